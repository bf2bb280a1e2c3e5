SELECT delivery_id,
       coalesce(sum(n) FILTER (distibutor_id IS NOT NULL), 0)::BIGINT AS n_rows,
       count(distibutor_id) AS n_distinct,
       count(distibutor_id) FILTER (n = 1) AS n_match,
       first(distibutor_id ORDER BY n DESC, distibutor_id) FILTER (n > 1 AND distibutor_id IS NOT NULL) AS worst_id,
       {{result}} AS result
FROM (SELECT delivery_id, distibutor_id, count(DISTINCT record_id) AS n FROM distributor_rows GROUP BY ALL)
GROUP BY delivery_id
