SELECT record_id, delivery_id, distibutor_id, state, gender, age, salary, broken_rules
FROM {{records}}
WHERE bad
