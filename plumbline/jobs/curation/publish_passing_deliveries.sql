WITH records AS {{records}}
SELECT record_id, delivery_id, business_date, distibutor_id, state, gender,
       TRY_CAST({{whole_number: age}} AS INT) AS age, {{number: salary}} AS salary
FROM records JOIN deliveries USING (delivery_id)
WHERE delivery_id NOT IN (SELECT delivery_id FROM records WHERE bad)
  AND delivery_id NOT IN (SELECT replaces_id FROM deliveries WHERE replaces_id <> delivery_id)
