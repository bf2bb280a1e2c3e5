SELECT sender,
       string_agg(concat_ws(chr(9), 'DISTRIBUTOR', column_name, test_case, result) || chr(10), '' ORDER BY rule_no)
           AS summary
FROM (
    SELECT sender, rule_no, {{counts}}, {{result}} AS result
    FROM {{tested: distributor_rows}} JOIN deliveries USING (delivery_id)
    GROUP BY sender, rule_no
)
JOIN {{rule_texts}} USING (rule_no)
GROUP BY sender
