WITH models AS (
    SELECT {{rate_key}}, unnest(['lm', 'wm']) AS model, unnest([numbers[2], numbers[6]]) AS units,
           unnest([numbers[3], numbers[7]]) AS cost, unnest([numbers[4], numbers[8]]) AS per_member
    FROM {{rate_numbers: rate_candidate}}
)
SELECT {{rate_key}}, model, per_member::DOUBLE AS stated, units::DOUBLE * cost::DOUBLE / 12000 AS expected
FROM models
WHERE expected IS NOT NULL
  AND CASE WHEN per_member IS NULL OR abs(expected) > 2e10 THEN true
           ELSE abs(units * cost - per_member * 12000) > 12 END
