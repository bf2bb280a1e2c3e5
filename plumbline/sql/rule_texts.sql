-- The column name and the wording under which reports list each distributor rule.
(SELECT rule_no, column_name, replace(replace(wording, '<column>', tested), '<name>', column_name) AS test_case
 FROM (
    SELECT rule_no, tested, CASE WHEN rule_no IN (8, 9) THEN 'STATE' ELSE tested END AS column_name,
        CASE
            WHEN rule_no = 0 THEN 'Compliance(<column> contained in registry,None)'
            WHEN rule_no = 2 THEN 'Compliance(STATE contained in PARIS,INDIA,OKLAHOMA,'
                || '`STATE` IS NULL OR `STATE` IN (''PARIS'',''INDIA'',''OKLAHOMA''),None)'
            WHEN rule_no = 6 THEN 'Compliance(GENDER contained in M,F,'
                || '`GENDER` IS NULL OR `GENDER` IN (''M'',''F''),None)'
            WHEN rule_no IN (4, 8) THEN 'Compliance(<name> should be UpperCase,'
                || 'COALESCE(<column>, '''') == COALESCE(UPPER(<column>), ''''),None)'
            WHEN rule_no IN (5, 9, 13) THEN 'Compliance(<name> should be Trimmed,'
                || 'COALESCE(<column>, '''') == COALESCE(TRIM(<column>), ''''),None)'
            WHEN rule_no = 10 THEN 'Compliance(AGE should be between 0 and 100,AGE BETWEEN 0 AND 100,None)'
            WHEN rule_no IN (11, 15) THEN 'Compliance(<column> is non-negative,'
                || 'COALESCE(CAST(<column> AS DECIMAL(20,10)), 0.0) >= 0,None)'
            WHEN rule_no = 16 THEN 'Compliance(SALARY should be zero when age < 15,SALARY == 0.0,Some(AGE < 15))'
            ELSE 'Completeness(<column>,None)'
        END AS wording
    FROM (
        SELECT tested, unnest(rule_nos) AS rule_no
        FROM (VALUES ('DISTIBUTOR_ID', [0, 1]), ('STATE', [2, 3, 4, 5]), ('GENDER', [6, 7, 8, 9]),
                     ('AGE', [10, 11, 12, 13]), ('SALARY', [14, 15, 16])) AS rules(tested, rule_nos))))
