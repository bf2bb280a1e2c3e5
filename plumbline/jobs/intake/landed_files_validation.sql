WITH data_lines AS {{landed_rows}}
SELECT file_id, rule_no,
       CASE WHEN lacking = [] THEN count(outcome) END AS n_rows,
       CASE WHEN lacking = [] THEN count(*) FILTER (outcome) END AS n_match,
       {{result}} AS result
FROM {{tested: data_lines}}
GROUP BY file_id, lacking, rule_no
