SELECT record_id, distibutor_id, day,
       min(valid_from) FILTER (valid_from > day) AS next_valid_from,
       CASE WHEN min(valid_from) > day THEN 'not_yet'
            WHEN next_valid_from IS NULL THEN 'lapsed'
            ELSE 'between_terms' END AS reason
FROM (SELECT *, recorded_at::DATE AS day FROM distributor_rows WHERE recorded_at IS NOT NULL)
JOIN distributor_registry USING (distibutor_id)
GROUP BY record_id, distibutor_id, day
HAVING NOT bool_or(valid_from <= day AND (valid_to IS NULL OR valid_to > day))
