WITH classes AS (
    SELECT table_name, column_name,
           CASE WHEN coalesce(value, '') = '' THEN 'blank'
                WHEN {{number: value}} IS NULL THEN 'text'
                WHEN {{number: value}} % 1 = 0 THEN 'integer'
                ELSE 'decimal' END AS class
    FROM {{text_cells}}
)
SELECT table_name, column_name,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'integer') AS n_integer,
       count(*) FILTER (class = 'decimal') AS n_decimal,
       count(*) FILTER (class = 'text') AS n_text,
       CASE WHEN n_blank = count(*) THEN NULL
            WHEN 100 * n_integer >= 95 * (count(*) - n_blank) THEN 'integer'
            WHEN 100 * (n_integer + n_decimal) >= 95 * (count(*) - n_blank) THEN 'decimal'
            ELSE 'text' END AS likely_type
FROM classes
GROUP BY table_name, column_name
