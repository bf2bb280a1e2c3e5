WITH results AS (
    SELECT delivery_id, rule_no, bool_and(outcome) IS NOT TRUE AS fails
    FROM {{tested: distributor_rows}}
    GROUP BY delivery_id, rule_no
)
SELECT resend.delivery_id, replaces_id,
       coalesce(list(later.rule_no ORDER BY later.rule_no) FILTER (earlier.fails AND NOT later.fails), [])
           AS fixed_rules,
       coalesce(list(later.rule_no ORDER BY later.rule_no) FILTER (later.fails AND NOT earlier.fails), [])
           AS regressed_rules,
       coalesce(list(later.rule_no ORDER BY later.rule_no) FILTER (earlier.fails AND later.fails), []) AS unfixed_rules
FROM deliveries AS resend
JOIN results AS later ON later.delivery_id = resend.delivery_id
JOIN results AS earlier ON earlier.delivery_id = replaces_id AND earlier.rule_no = later.rule_no
WHERE replaces_id <> resend.delivery_id
GROUP BY resend.delivery_id, replaces_id
