WITH messages AS {{messages}}
SELECT message_id, CASE WHEN corrupt THEN 'corrupt' WHEN bad THEN 'quarantined' ELSE 'accepted' END AS route,
       distibutor_id, state, gender, age, salary, CASE WHEN NOT corrupt THEN broken_rules END AS broken_rules
FROM {{flagged: messages}}
