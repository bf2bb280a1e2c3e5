SELECT column_name,
       regexp_replace(regexp_replace(regexp_replace(value, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'),
                      '[0-9]', '9', 'g') AS shape,
       count(*) AS n_rows, n_rows / (SELECT count(*) FROM distributor_rows) AS share, min(record_id) AS first_record_id
FROM distributor_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (distibutor_id, state, gender, age, salary))
GROUP BY column_name, shape
