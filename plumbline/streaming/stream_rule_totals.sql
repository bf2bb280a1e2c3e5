SELECT rule_no, {{counts}}, n_match / nullif(n_rows, 0) AS ratio, {{result}} AS result
FROM {{tested: distributor_rows}}
GROUP BY rule_no
