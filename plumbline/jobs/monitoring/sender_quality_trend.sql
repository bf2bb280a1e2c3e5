WITH daily AS (
    SELECT sender, business_date AS day, count(DISTINCT delivery_id) AS sent, count(record_id) AS total,
           count(*) FILTER (bad) AS faulty
    FROM deliveries LEFT JOIN {{records}} USING (delivery_id)
    WHERE business_date IS NOT NULL
    GROUP BY sender, business_date
), calendar AS (
    SELECT sender, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY sender
)
SELECT sender, day, coalesce(sent, 0) AS n_deliveries, coalesce(total, 0) AS n_records, coalesce(faulty, 0) AS n_bad,
       sum(faulty) OVER last_week / nullif(sum(total) OVER last_week, 0) AS week_bad_share
FROM calendar LEFT JOIN daily USING (sender, day)
WINDOW last_week AS (PARTITION BY sender ORDER BY day ROWS 6 PRECEDING)
