WITH baseline AS (
    SELECT rate_key, measure, value AS b FROM {{rate_cells: rate_baseline}}
    QUALIFY count(*) OVER (PARTITION BY rate_key, measure) = 1
), candidate AS (
    SELECT rate_key, measure, value AS c FROM {{rate_cells: rate_candidate}}
    QUALIFY count(*) OVER (PARTITION BY rate_key, measure) = 1
), pairs AS (
    SELECT *, b IS NULL AND c IS NULL OR (abs(c - b) <= 0.001 + 0.01 * abs(b)) IS TRUE AS outcome
    FROM baseline JOIN candidate USING (rate_key, measure)
)
SELECT measure, {{counts}}, count(*) FILTER ((b IS NULL) <> (c IS NULL)) AS n_one_sided,
       max(abs(c - b))::DOUBLE AS max_difference, {{result}} AS result
FROM (SELECT unnest({{measures}}) AS measure) LEFT JOIN pairs USING (measure)
GROUP BY measure
