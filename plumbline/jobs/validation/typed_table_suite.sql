SELECT rule_no, {{counts}}, {{result}} AS result
FROM (SELECT unnest(range(10))::INT AS rule_no)
LEFT JOIN (
    SELECT unnest(range(10))::INT AS rule_no, unnest([
        l_partkey IS NOT NULL,
        l_returnflag IS NULL OR l_returnflag IN ('A', 'N', 'R'),
        (l_quantity BETWEEN 1 AND 50) IS TRUE,
        (l_discount BETWEEN 0 AND 0.08) IS TRUE,
        l_tax IS NULL OR l_tax >= 0,
        l_extendedprice IS NULL OR l_extendedprice > 0,
        (l_extendedprice >= 100 * l_quantity) IS TRUE,
        CASE WHEN l_linestatus = 'F' THEN (l_shipdate < DATE '2001-01-01') IS TRUE END,
        CASE WHEN l_returnflag = 'R' THEN (l_discount = 0) IS TRUE END,
        CASE WHEN l_returnflag = 'X' THEN (l_tax = 0) IS TRUE END
    ]) AS outcome
    FROM lineitem
) USING (rule_no)
GROUP BY rule_no
