WITH cells AS (
    SELECT delivery_id, [trim(distibutor_id, ' '), trim(state, ' '), trim(gender, ' ')] AS texts,
           unnest(['age', 'salary', 'age', 'salary']) AS column_name,
           unnest([true, true, false, false]) AS is_source,
           unnest([round({{any_number: age}}), round({{any_number: salary}}),
                   ({{whole_number: age}})::DOUBLE, round({{number: salary}})::DOUBLE]) AS value
    FROM distributor_rows
), tuples AS (
    SELECT delivery_id, column_name, bool_and(is_source) AS source_only, bool_and(NOT is_source) AS loaded_only
    FROM cells GROUP BY delivery_id, texts, column_name, value
)
SELECT delivery_id, column_name, count(*) FILTER (source_only) AS n_source_only,
       count(*) FILTER (loaded_only) AS n_loaded_only,
       if(n_source_only + n_loaded_only = 0, 'Success', 'Failure') AS result
FROM tuples GROUP BY delivery_id, column_name
