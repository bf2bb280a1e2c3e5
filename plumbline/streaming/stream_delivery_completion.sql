SELECT delivery_id, sender, count(*) AS n_records, count(*) FILTER (bad) AS n_bad,
       greatest(received_at, list(arrived_at ORDER BY arrived_at)[declared_rows]) AS completed_at,
       if(n_bad = 0, 'clean', 'bad') AS outcome
FROM {{records}} JOIN deliveries USING (delivery_id)
GROUP BY delivery_id, sender, received_at, declared_rows
HAVING declared_rows BETWEEN 1 AND count(*)
