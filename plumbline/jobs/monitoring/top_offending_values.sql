WITH offenders AS (
    SELECT rule_no,
           CASE WHEN rule_no < 2 THEN distibutor_id WHEN rule_no < 6 THEN state WHEN rule_no < 10 THEN gender
                WHEN rule_no < 14 THEN age ELSE salary END AS bad_value,
           count(*) AS n_rows
    FROM {{tested: distributor_rows}}
    WHERE NOT outcome
    GROUP BY ALL
)
SELECT rule_no, (row_number() OVER (PARTITION BY rule_no ORDER BY n_rows DESC, bad_value NULLS FIRST))::INT AS place,
       bad_value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY rule_no) AS share
FROM offenders
QUALIFY place <= 10
