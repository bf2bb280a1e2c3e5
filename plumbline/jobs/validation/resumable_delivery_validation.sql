SELECT delivery_id, rule_no, {{counts}}, {{result}} AS result
FROM {{tested: distributor_rows}}
GROUP BY delivery_id, rule_no
