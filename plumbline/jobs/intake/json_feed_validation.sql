WITH messages AS {{messages}}
SELECT arrived_at::DATE AS day, rule_no,
       count(outcome) FILTER (NOT corrupt) AS n_rows,
       count(*) FILTER (outcome AND NOT corrupt) AS n_match,
       {{result}} AS result,
       count(*) FILTER (corrupt) AS n_corrupt
FROM {{tested: messages}}
GROUP BY day, rule_no
