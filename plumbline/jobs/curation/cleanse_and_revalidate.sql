WITH repaired AS (
    SELECT broken_rules AS broken_before,
           nullif(trim(distibutor_id, ' '), '') AS distibutor_id,
           upper(nullif(trim(state, ' '), '')) AS state,
           upper(nullif(trim(gender, ' '), '')) AS gender,
           nullif(trim(age, ' '), '') AS age,
           nullif(trim(salary, ' '), '') AS salary
    FROM {{flagged: distributor_rows}}
), compared AS (
    SELECT rule_no, outcome, list_contains(broken_before, rule_no) AS was_broken, outcome IS FALSE AS is_broken
    FROM {{tested: repaired}}
)
SELECT rule_no,
       count(*) FILTER (was_broken) AS n_broken_before,
       count(*) FILTER (is_broken) AS n_broken_after,
       count(*) FILTER (was_broken AND NOT is_broken) AS n_fixed,
       count(*) FILTER (is_broken AND NOT was_broken) AS n_newly_broken,
       if(bool_and(outcome), 'Success', 'Failure') AS result_after
FROM (SELECT unnest(range(17))::INT AS rule_no) LEFT JOIN compared USING (rule_no)
GROUP BY rule_no
