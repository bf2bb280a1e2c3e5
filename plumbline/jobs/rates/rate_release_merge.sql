WITH baseline AS (SELECT DISTINCT *, json_array({{rate_key}})::VARCHAR AS rate_key FROM {{rate_rows: rate_baseline}}),
candidate AS (SELECT DISTINCT *, json_array({{rate_key}})::VARCHAR AS rate_key FROM {{rate_rows: rate_candidate}}),
accepted AS (
    SELECT rate_key FROM candidate GROUP BY rate_key HAVING count(*) = 1
    EXCEPT
    SELECT rate_key FROM {{rate_numbers: rate_candidate}} WHERE list_min(numbers[1:8]) < 0
)
SELECT * EXCLUDE (rate_key), if(rate_key IN (SELECT rate_key FROM baseline), 'updated', 'inserted') AS origin
FROM candidate WHERE rate_key IN (FROM accepted)
UNION ALL
SELECT * EXCLUDE (rate_key), 'kept' FROM baseline WHERE rate_key NOT IN (FROM accepted)
