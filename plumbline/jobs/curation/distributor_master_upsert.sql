SELECT distibutor_id, state, gender, age, salary, record_id, recorded_at,
       min(recorded_at) OVER (PARTITION BY distibutor_id) AS first_recorded_at,
       count(*) OVER (PARTITION BY distibutor_id) AS n_records
FROM {{records}}
WHERE NOT bad AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY distibutor_id ORDER BY recorded_at DESC, record_id DESC) = 1
