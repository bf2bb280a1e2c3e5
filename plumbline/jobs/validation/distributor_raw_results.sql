SELECT rule_no, 'DISTRIBUTOR' AS check_name,
       split_part(test_case, '(', 1) || 'Constraint(' || test_case || ')' AS constraint_text,
       result AS constraint_status, n_rows, n_match
FROM {{rule_totals: distributor_rows}}
JOIN {{rule_texts}} USING (rule_no)
