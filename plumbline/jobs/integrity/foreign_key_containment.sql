WITH cells(column_name, value, occurs) AS (
    SELECT 'l_orderkey', l_orderkey, l_orderkey IN (SELECT o_orderkey FROM orders) FROM lineitem
    UNION ALL SELECT 'l_partkey', l_partkey, l_partkey IN (SELECT p_partkey FROM part) FROM lineitem
    UNION ALL SELECT 'l_suppkey', l_suppkey, l_suppkey IN (SELECT s_suppkey FROM supplier) FROM lineitem
    UNION ALL SELECT 'o_custkey', o_custkey, o_custkey IN (SELECT c_custkey FROM customer) FROM orders
    UNION ALL SELECT 'o_orderkey', o_orderkey, o_orderkey IN (SELECT l_orderkey FROM lineitem) FROM orders
    UNION ALL SELECT 'delivery_id', delivery_id, delivery_id IN (SELECT delivery_id FROM deliveries)
              FROM distributor_rows
    UNION ALL SELECT 'replaces_id', replaces_id, replaces_id IN (SELECT delivery_id FROM deliveries) FROM deliveries
)
SELECT column_name, {{counts}}, count(DISTINCT value) FILTER (NOT outcome) AS n_missing_values, {{result}} AS result
FROM (
    SELECT unnest(['l_orderkey', 'l_partkey', 'l_suppkey', 'o_custkey', 'o_orderkey', 'delivery_id', 'replaces_id'])
        AS column_name
)
LEFT JOIN (SELECT *, value IS NULL OR occurs AS outcome FROM cells) USING (column_name)
GROUP BY column_name
