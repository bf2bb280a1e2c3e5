WITH shares AS (
    SELECT delivery_id, sender, received_at, count(*) FILTER (bad) / count(*) AS bad_share
    FROM {{records}} JOIN deliveries USING (delivery_id)
    GROUP BY delivery_id, sender, received_at
    HAVING count(*) >= 10
)
SELECT *, coalesce(bad_share > threshold, false) AS anomalous
FROM (
    SELECT delivery_id, sender, bad_share, (count(*) OVER history)::INT AS n_history,
           CASE WHEN count(*) OVER history >= 5
                THEN avg(bad_share) OVER history + 2 * stddev_samp(bad_share) OVER history + 0.001 END AS threshold
    FROM shares
    WINDOW history AS (PARTITION BY sender ORDER BY received_at, delivery_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
