WITH winners AS (
    SELECT * FROM deliveries
    WHERE business_date IS NOT NULL AND delivery_id IN (SELECT delivery_id FROM distributor_rows)
    QUALIFY row_number() OVER (PARTITION BY sender, business_date ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT sender, business_date, rule_no, delivery_id, {{counts}}, {{result}} AS result
FROM {{tested: distributor_rows}} JOIN winners USING (delivery_id)
GROUP BY sender, business_date, rule_no, delivery_id
