SELECT file_id, line_no, distibutor_id, state, gender, age, salary, surplus <> 0 AS ragged
FROM {{landed_rows}}
