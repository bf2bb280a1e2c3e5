WITH RECURSIVE links AS (
    SELECT delivery_id, replaces_id FROM deliveries
    WHERE replaces_id <> delivery_id AND replaces_id IN (SELECT delivery_id FROM deliveries)
), descent(delivery_id, original_id, depth) AS (
    SELECT delivery_id, delivery_id, 0 FROM deliveries WHERE delivery_id NOT IN (SELECT delivery_id FROM links)
    UNION ALL
    SELECT links.delivery_id, original_id, depth + 1 FROM links JOIN descent ON replaces_id = descent.delivery_id
), families AS (
    SELECT original_id, count(*) AS n_versions,
           first(delivery_id ORDER BY depth DESC, received_at DESC, delivery_id DESC) AS current_id
    FROM descent JOIN deliveries USING (delivery_id)
    GROUP BY original_id
)
SELECT delivery_id, original_id, depth, n_versions, current_id
FROM deliveries LEFT JOIN descent USING (delivery_id) LEFT JOIN families USING (original_id)
