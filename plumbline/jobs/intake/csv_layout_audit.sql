WITH blanks AS (
    SELECT file_id, count(*) FILTER (trim(line_text, ' ') = '') AS n_blank FROM landed_lines GROUP BY file_id
), shapes AS (
    SELECT file_id, n_blank, count(line_no) AS n_data,
           count(*) FILTER (surplus < 0) AS n_short, count(*) FILTER (surplus > 0) AS n_long,
           ['distibutor_id', 'state', 'gender', 'age', 'salary'] AS known
    FROM blanks LEFT JOIN {{landed_rows}} USING (file_id)
    GROUP BY file_id, n_blank
)
SELECT file_id, n_blank, n_data, n_short, n_long,
       coalesce(lacking, known) AS missing_columns,
       coalesce(len(list_filter(names, lambda name: NOT list_contains(known, name))), 0)::INT AS n_unknown,
       CASE WHEN n_data = 0 THEN 'empty'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN n_short > 0 OR n_long > 0 THEN 'ragged'
            ELSE 'ok' END AS status
FROM shapes LEFT JOIN {{landed_files}} USING (file_id)
