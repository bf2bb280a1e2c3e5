WITH files AS (
    SELECT 'distributor_rows' AS table_name, delivery_id AS file_id FROM distributor_rows
    UNION SELECT 'rate_baseline', book_id FROM rate_baseline
    UNION SELECT 'rate_candidate', book_id FROM rate_candidate
), counted AS (
    SELECT rule_id, file_id, {{counts}} FROM {{declared_outcomes}} GROUP BY rule_id, file_id
), results AS (
    SELECT *, (n_rows > 0 AND 100 * n_match >= coalesce(min_percent, 100) * n_rows) IS NOT TRUE AS fails
    FROM files JOIN check_rules USING (table_name) LEFT JOIN counted USING (rule_id, file_id)
), checks AS (
    SELECT table_name, file_id, check_name, count(*) AS n_rules,
           count(*) FILTER (fails AND severity = 'Warning') AS n_warnings,
           count(*) FILTER (fails AND severity <> 'Warning') AS n_errors
    FROM results
    GROUP BY table_name, file_id, check_name
)
SELECT * EXCLUDE (grade),
       ['Success', 'Warning', 'Error'][grade] AS check_status,
       ['Success', 'Warning', 'Error'][max(grade) OVER (PARTITION BY table_name, file_id)] AS file_status
FROM (SELECT *, CASE WHEN n_errors > 0 THEN 3 WHEN n_warnings > 0 THEN 2 ELSE 1 END AS grade FROM checks)
