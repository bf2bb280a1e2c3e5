SELECT sender, rule_no,
       (row_number() OVER (PARTITION BY sender, rule_no ORDER BY arrived_at DESC, record_id DESC))::INT AS place,
       record_id, delivery_id, distibutor_id, state, gender, age, salary,
       count(*) OVER (PARTITION BY sender, rule_no) AS n_broken
FROM (SELECT *, unnest(broken_rules) AS rule_no FROM {{records}})
JOIN deliveries USING (delivery_id)
QUALIFY place <= 3
