WITH verified AS (
    SELECT delivery_id, count(*) FILTER (result = 'Failure')::INT AS failures
    FROM (SELECT delivery_id, {{counts}}, {{result}} AS result FROM {{tested: distributor_rows}}
          GROUP BY delivery_id, rule_no)
    GROUP BY delivery_id
)
SELECT request_id, delivery_id,
       CASE WHEN object IS NULL THEN 'bad_config'
            WHEN (lower(object ->> 'runMode') IN ('local', 'cluster')) IS NOT TRUE THEN 'unknown_mode'
            WHEN (object ->> 'fileName') IS DISTINCT FROM 'DISTRIBUTOR' THEN 'unknown_file'
            WHEN failures IS NULL THEN 'skipped'
            WHEN failures = 0 THEN 'Success'
            ELSE 'Failure' END AS outcome,
       CASE WHEN outcome IN ('Success', 'Failure') THEN failures END AS n_failed
FROM (SELECT *, {{json_object: config}} AS object FROM run_requests)
LEFT JOIN verified USING (delivery_id)
