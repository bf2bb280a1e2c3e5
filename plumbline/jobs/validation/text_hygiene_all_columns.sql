WITH text_columns AS (
    SELECT 'distributor_rows' AS table_name,
           unnest(['distibutor_id', 'state', 'gender', 'age', 'salary']) AS column_name
    UNION ALL
    SELECT table_name, unnest(['lob', 'payer_type', 'bt_cat', 'mr_line_com_bt', 'bench_year'] || {{measures}})
    FROM (VALUES ('rate_baseline'), ('rate_candidate')) AS rate_tables(table_name)
)
SELECT table_name, column_name,
       count(row_no) AS n_rows,
       count(value) AS n_complete,
       count(row_no) FILTER (coalesce(value, '') = '') AS n_blank,
       count(row_no) FILTER (value IS NULL OR value = upper(value)) AS n_upper,
       count(row_no) FILTER (value IS NULL OR value = trim(value, ' ')) AS n_trimmed,
       if(n_rows > 0 AND n_complete = n_rows, 'Success', 'Failure') AS complete_result,
       if(n_rows > 0 AND n_upper = n_rows, 'Success', 'Failure') AS upper_result,
       if(n_rows > 0 AND n_trimmed = n_rows, 'Success', 'Failure') AS trimmed_result
FROM text_columns
LEFT JOIN {{text_cells}} USING (table_name, column_name)
GROUP BY table_name, column_name
