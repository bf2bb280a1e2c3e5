-- Every value of every string column of the three delivered tables.
(SELECT 'distributor_rows' AS table_name, delivery_id AS file_id, row_no, column_name, value
 FROM (SELECT row_number() OVER () AS row_no, * FROM distributor_rows)
 UNPIVOT INCLUDE NULLS (value FOR column_name IN (distibutor_id, state, gender, age, salary))
 UNION ALL
 SELECT table_name, book_id, row_no, column_name, value
 FROM (SELECT row_number() OVER () AS row_no, *
       FROM (SELECT 'rate_baseline' AS table_name, * FROM rate_baseline
             UNION ALL SELECT 'rate_candidate', * FROM rate_candidate))
 UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, table_name, book_id)))))
