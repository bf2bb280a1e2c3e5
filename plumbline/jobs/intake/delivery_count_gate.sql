SELECT delivery_id, declared_rows, count(record_id) AS n_loaded, count(DISTINCT record_id) AS n_records,
       CASE WHEN sender IS NULL THEN 'no_manifest'
            WHEN n_records = 0 THEN 'empty'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN n_records < declared_rows THEN 'short'
            WHEN n_records > declared_rows THEN 'over'
            ELSE 'complete' END AS status
FROM deliveries FULL JOIN distributor_rows USING (delivery_id)
GROUP BY delivery_id, sender, declared_rows
