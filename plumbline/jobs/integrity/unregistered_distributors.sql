WITH tidy_ids AS (
    SELECT translate(trim(distibutor_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM distributor_registry
)
SELECT distibutor_id, count(DISTINCT record_id) AS n_records, count(DISTINCT delivery_id) AS n_deliveries,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       CASE WHEN translate(trim(distibutor_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                 IN (FROM tidy_ids) THEN 'format' ELSE 'unknown' END AS reason
FROM distributor_rows
WHERE distibutor_id IS NOT NULL AND distibutor_id NOT IN (SELECT distibutor_id FROM distributor_registry)
GROUP BY distibutor_id
