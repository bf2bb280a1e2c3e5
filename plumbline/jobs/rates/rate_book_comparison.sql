WITH books AS (
    SELECT book_id, count(*) FILTER (side = 1) AS n_baseline, count(*) FILTER (side = 2) AS n_candidate
    FROM (SELECT book_id, 1 AS side FROM rate_baseline UNION ALL SELECT book_id, 2 FROM rate_candidate)
    GROUP BY book_id
), unequal AS (
    SELECT book_id, list(DISTINCT measure ORDER BY measure) AS names FROM {{rate_differences}} GROUP BY book_id
)
SELECT books.*, coalesce(names, []) AS unequal_measures, if(names IS NULL, 'Success', 'Failure') AS result
FROM books LEFT JOIN unequal USING (book_id)
