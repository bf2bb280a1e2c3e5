SELECT rule_id, table_name, check_name, n_rows, n_match, n_match / nullif(n_rows, 0) AS ratio, result
FROM {{declared_results}}
