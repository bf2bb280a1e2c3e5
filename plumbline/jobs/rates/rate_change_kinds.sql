WITH baseline AS (
    SELECT book_id, rate_key, measure, min(value) AS b
    FROM {{rate_cells: rate_baseline}} GROUP BY ALL HAVING count(*) = 1
), candidate AS (
    SELECT book_id, rate_key, measure, min(value) AS c
    FROM {{rate_cells: rate_candidate}} GROUP BY ALL HAVING count(*) = 1
), changes AS (
    SELECT book_id,
           CASE WHEN b IS NOT DISTINCT FROM c THEN 'same'
                WHEN c IS NULL THEN 'lost'
                WHEN b IS NULL THEN 'gained'
                WHEN b + c = 0 THEN 'flipped'
                WHEN c IN (10 * b, 100 * b, 1000 * b) OR b IN (10 * c, 100 * c, 1000 * c) THEN 'rescaled'
                WHEN abs(c - b) <= 0.01 * abs(b) THEN 'nudged'
                ELSE 'revised' END AS kind
    FROM baseline JOIN candidate USING (book_id, rate_key, measure)
)
SELECT book_id,
       count(*) FILTER (kind = 'same') AS n_same,
       count(*) FILTER (kind = 'lost') AS n_lost,
       count(*) FILTER (kind = 'gained') AS n_gained,
       count(*) FILTER (kind = 'flipped') AS n_flipped,
       count(*) FILTER (kind = 'rescaled') AS n_rescaled,
       count(*) FILTER (kind = 'nudged') AS n_nudged,
       count(*) FILTER (kind = 'revised') AS n_revised,
       CASE WHEN bool_or(kind IN ('lost', 'flipped', 'rescaled')) THEN 'damaged'
            WHEN bool_or(kind IN ('gained', 'revised')) THEN 'revised'
            ELSE 'steady' END AS verdict
FROM changes
GROUP BY book_id
