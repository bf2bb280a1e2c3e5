WITH as_csv AS (SELECT nullif(COLUMNS(['distibutor_id', 'state', 'gender', 'age', 'salary']), '') FROM distributor_rows)
SELECT 'csv' AS file_format, * FROM {{rule_totals: as_csv}}
UNION ALL
SELECT unnest(['json', 'parquet']), * FROM {{rule_totals: distributor_rows}}
