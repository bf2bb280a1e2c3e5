-- Each feed message once, decoded.
(SELECT message_id, arrived_at, object IS NULL AS corrupt,
        object ->> 'DISTIBUTOR_ID' AS distibutor_id, object ->> 'STATE' AS state, object ->> 'GENDER' AS gender,
        object ->> 'AGE' AS age, object ->> 'SALARY' AS salary
 FROM (SELECT DISTINCT *, {{json_object: body}} AS object FROM feed_messages))
