WITH data_lines AS (SELECT * FROM {{landed_rows}} WHERE lacking <> []),
needs AS (
    SELECT *, CASE WHEN rule_no < 2 THEN ['distibutor_id'] WHEN rule_no < 6 THEN ['state']
                   WHEN rule_no < 10 THEN ['gender'] WHEN rule_no < 14 THEN ['age']
                   WHEN rule_no < 16 THEN ['salary'] ELSE ['salary', 'age'] END AS needed
    FROM {{tested: data_lines}}
)
SELECT file_id, rule_no, evaluated,
       CASE WHEN evaluated THEN count(outcome) END AS n_rows,
       CASE WHEN evaluated THEN count(*) FILTER (outcome) END AS n_match,
       {{result}} AS result
FROM (SELECT *, NOT list_has_any(lacking, needed) AS evaluated FROM needs)
GROUP BY file_id, rule_no, evaluated
