SELECT order_year, rule_name, {{counts}},
       count(DISTINCT o_orderkey) FILTER (NOT outcome) AS n_bad_orders, {{result}} AS result
FROM (
    SELECT o_orderkey, year(o_orderdate)::INT AS order_year,
           unnest(['ships_after_order', 'price_within_total', 'status_agrees']) AS rule_name,
           unnest([(l_shipdate >= o_orderdate) IS TRUE,
                   (l_extendedprice <= o_totalprice) IS TRUE,
                   CASE WHEN o_orderstatus IN ('F', 'O') THEN (l_linestatus = o_orderstatus) IS TRUE END]) AS outcome
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
)
GROUP BY order_year, rule_name
