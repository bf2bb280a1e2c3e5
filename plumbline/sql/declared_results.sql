-- Every declared rule with its counts, which are null if it is unusable, and its result.
(SELECT *, CASE WHEN n_rows > 0 AND 100 * n_match >= coalesce(min_percent, 100) * n_rows
                THEN 'Success' ELSE 'Failure' END AS result
 FROM check_rules LEFT JOIN (SELECT rule_id, {{counts}} FROM {{declared_outcomes}} GROUP BY rule_id) USING (rule_id))
