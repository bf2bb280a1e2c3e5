WITH checks AS (
    SELECT table_name, check_name, count(*) AS n_rules,
           count(*) FILTER (result = 'Failure' AND severity = 'Warning') AS n_warnings,
           count(*) FILTER (result = 'Failure' AND severity <> 'Warning') AS n_errors
    FROM {{declared_results}}
    GROUP BY table_name, check_name
)
SELECT * EXCLUDE (grade),
       ['Success', 'Warning', 'Error'][grade] AS check_status,
       ['Success', 'Warning', 'Error'][max(grade) OVER (PARTITION BY table_name)] AS table_status
FROM (SELECT *, CASE WHEN n_errors > 0 THEN 3 WHEN n_warnings > 0 THEN 2 ELSE 1 END AS grade FROM checks)
