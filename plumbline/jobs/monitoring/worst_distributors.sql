WITH records AS (SELECT * FROM {{records}} WHERE distibutor_id IN (SELECT distibutor_id FROM distributor_registry)),
top_rules AS (
    SELECT distibutor_id, first(rule_no ORDER BY n DESC, rule_no) AS top_rule
    FROM (SELECT distibutor_id, rule_no, count(*) AS n FROM (SELECT *, unnest(broken_rules) AS rule_no FROM records)
          GROUP BY ALL)
    GROUP BY distibutor_id
), totals AS (
    SELECT distibutor_id, count(*) AS n_records, count(*) FILTER (bad) AS n_bad,
           max(arrived_at) FILTER (bad) AS last_bad_at
    FROM records
    GROUP BY distibutor_id
)
SELECT (row_number() OVER (ORDER BY n_bad DESC, distibutor_id))::INT AS place,
       distibutor_id, n_records, n_bad, top_rule, last_bad_at
FROM totals JOIN top_rules USING (distibutor_id)
QUALIFY place <= 100
