WITH ids AS (
    SELECT distibutor_id,
           bool_or(valid_from <= '2025-01-01' AND (valid_to IS NULL OR valid_to > '2025-01-01')) AS in_old,
           bool_or(valid_from <= '2025-03-01' AND (valid_to IS NULL OR valid_to > '2025-03-01')) AS in_new
    FROM distributor_registry GROUP BY distibutor_id
)
SELECT record_id, delivery_id, distibutor_id, if(in_new, r.broken_rules, [0] || r.broken_rules) AS broken_rules,
       CASE WHEN bad THEN 'held' WHEN in_new THEN 'released' ELSE 'recalled' END AS outcome
FROM {{records}} r JOIN ids USING (distibutor_id)
WHERE in_old != in_new
