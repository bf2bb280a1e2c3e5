WITH baseline AS (
    SELECT rate_key, rate_key || list_transform(numbers, lambda x: round(x)::BIGINT)::VARCHAR AS content
    FROM {{rate_numbers: rate_baseline}}
), candidate AS (
    SELECT book_id, rate_key IN (SELECT rate_key FROM baseline) AS known,
           (rate_key || list_transform(numbers, lambda x: round(x)::BIGINT)::VARCHAR)
               IN (SELECT content FROM baseline) AS same
    FROM {{rate_numbers: rate_candidate}}
)
SELECT book_id, count(*) FILTER (NOT known) AS n_new, count(*) FILTER (same) AS n_same,
       count(*) FILTER (known AND NOT same) AS n_changed
FROM candidate
GROUP BY book_id
