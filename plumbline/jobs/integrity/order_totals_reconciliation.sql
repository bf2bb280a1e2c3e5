WITH stated AS (
    SELECT o_orderkey, CASE WHEN abs(o_totalprice) < 1e12 THEN o_totalprice::VARCHAR::DECIMAL(18, 2) END AS total
    FROM orders
), lines AS (
    SELECT l_orderkey, CASE WHEN abs(l_extendedprice) < 1e12 THEN l_extendedprice::VARCHAR::DECIMAL(18, 2) END AS amount
    FROM lineitem
)
SELECT coalesce(o_orderkey, l_orderkey) AS order_key, round(total)::BIGINT AS stated_total,
       count(l_orderkey) AS n_lines, round(sum(amount))::BIGINT AS line_total,
       CASE WHEN o_orderkey IS NULL THEN 'no_order'
            WHEN n_lines = 0 THEN 'no_lines'
            WHEN stated_total IS NOT DISTINCT FROM line_total THEN 'equal'
            ELSE 'different' END AS status
FROM stated FULL JOIN lines ON l_orderkey = o_orderkey
GROUP BY o_orderkey, l_orderkey, total
