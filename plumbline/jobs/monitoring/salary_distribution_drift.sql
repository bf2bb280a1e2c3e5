WITH salaries AS (
    SELECT sender, {{number: salary}} AS amount, business_date < DATE '2025-02-01' AS earlier
    FROM (SELECT DISTINCT * FROM distributor_rows) JOIN deliveries USING (delivery_id)
    WHERE amount > 0 AND business_date IS NOT NULL
), cumulative AS (
    SELECT sender,
           count(*) FILTER (earlier) OVER (PARTITION BY sender) AS n_earlier,
           count(*) FILTER (NOT earlier) OVER (PARTITION BY sender) AS n_later,
           count(*) FILTER (earlier) OVER (PARTITION BY sender ORDER BY amount) AS earlier_so_far,
           count(*) FILTER (NOT earlier) OVER (PARTITION BY sender ORDER BY amount) AS later_so_far
    FROM salaries
)
SELECT sender, n_earlier, n_later, gap / (n_earlier * n_later) AS distance,
       100 * gap > 15 * n_earlier * n_later AS drifted
FROM (
    SELECT sender, n_earlier, n_later, max(abs(earlier_so_far * n_later - later_so_far * n_earlier)) AS gap
    FROM cumulative
    WHERE n_earlier > 0 AND n_later > 0
    GROUP BY ALL
)
