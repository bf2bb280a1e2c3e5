WITH breaks AS (
    SELECT *, count(*) OVER (PARTITION BY rule_no) AS n
    FROM (SELECT record_id, unnest(broken_rules) AS rule_no FROM {{records}})
)
SELECT a.rule_no AS rule_a, b.rule_no AS rule_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       n_both / (n_a + n_b - n_both) AS overlap, n_both = n_a AS a_implies_b
FROM breaks AS a JOIN breaks AS b USING (record_id)
WHERE a.rule_no <> b.rule_no
GROUP BY a.rule_no, b.rule_no, a.n, b.n
