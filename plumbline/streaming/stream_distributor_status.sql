WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY distibutor_id ORDER BY recorded_at, record_id) AS turn
    FROM {{records}}
    WHERE recorded_at IS NOT NULL AND distibutor_id IN (SELECT distibutor_id FROM distributor_registry)
)
SELECT distibutor_id, arg_max(record_id, turn) AS last_record_id, max(recorded_at) FILTER (NOT bad) AS last_clean_at,
       count(*) - coalesce(max(turn) FILTER (NOT bad), 0) AS n_bad_since,
       CASE WHEN n_bad_since = 0 THEN 'ok' WHEN n_bad_since <= 2 THEN 'watch' ELSE 'suspended' END AS status
FROM numbered
GROUP BY distibutor_id
