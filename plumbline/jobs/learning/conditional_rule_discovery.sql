WITH records AS (SELECT DISTINCT *, arrived_at < DATE '2025-02-01' AS training FROM distributor_rows),
cells AS (
    SELECT record_id, training, name, value
    FROM records UNPIVOT INCLUDE NULLS (value FOR name IN (state, gender, age, salary))
), common AS (
    SELECT name AS column_name, value AS expected_value FROM cells
    WHERE training
    GROUP BY name, value
    HAVING 2 * count(*) >= (SELECT count(*) FROM records WHERE training)
), pairs AS (
    SELECT given.name AS where_column, given.value AS where_value, target.name AS column_name,
           target.value AS expected_value,
           count(*) FILTER (training) AS n_train_match, count(*) FILTER (NOT training) AS n_test_match
    FROM cells AS given JOIN cells AS target USING (record_id, training)
    WHERE given.name NOT IN ('salary', target.name) AND given.value IS NOT NULL
    GROUP BY ALL
), totalled AS (
    SELECT *, (sum(n_train_match) OVER scope)::BIGINT AS n_train, (sum(n_test_match) OVER scope)::BIGINT AS n_test
    FROM pairs
    WINDOW scope AS (PARTITION BY where_column, where_value, column_name)
)
SELECT where_column, where_value, column_name, expected_value, n_train, n_train_match, n_test, n_test_match,
       n_test > 0 AND 10 * n_test_match >= 9 * n_test AS confirmed
FROM totalled ANTI JOIN common USING (column_name, expected_value)
WHERE expected_value IS NOT NULL AND n_train >= 20 AND 10 * n_train_match >= 9 * n_train
