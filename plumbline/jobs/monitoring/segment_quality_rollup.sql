SELECT ['sender_state', 'sender', 'state', 'total'][grouping(sender, state) + 1] AS grain, sender, state,
       count(*) AS n_records, count(*) FILTER (bad) AS n_bad, sum(len(broken_rules))::BIGINT AS n_breaks,
       count(DISTINCT delivery_id) FILTER (bad) AS n_bad_deliveries, n_bad / n_records AS bad_share
FROM {{records}} LEFT JOIN deliveries USING (delivery_id)
GROUP BY CUBE (sender, state)
HAVING count(*) > 0
