-- The 17 distributor rules over all rows of $1, even if it has none.
(SELECT rule_no, {{counts}}, {{result}} AS result
 FROM (SELECT unnest(range(17))::INT AS rule_no) LEFT JOIN {{tested: $1}} USING (rule_no)
 GROUP BY rule_no)
