WITH results AS (
    SELECT sender, received_at, delivery_id, rule_no, {{counts}}, {{result}} AS result
    FROM {{tested: distributor_rows}} JOIN deliveries USING (delivery_id)
    GROUP BY sender, received_at, delivery_id, rule_no
), numbered AS (
    SELECT *, row_number() OVER in_turn AS turn, lead(delivery_id) OVER in_turn AS next_id,
           row_number() OVER (PARTITION BY sender, rule_no, result ORDER BY received_at, delivery_id) AS turn_in_result
    FROM results
    WINDOW in_turn AS (PARTITION BY sender, rule_no ORDER BY received_at, delivery_id)
)
SELECT sender, rule_no, first(delivery_id ORDER BY turn) AS first_delivery_id,
       last(delivery_id ORDER BY turn) AS last_delivery_id, count(*) AS n_deliveries,
       last(next_id ORDER BY turn) AS ended_by
FROM numbered
WHERE result = 'Failure'
GROUP BY sender, rule_no, turn - turn_in_result
HAVING count(*) >= 3
