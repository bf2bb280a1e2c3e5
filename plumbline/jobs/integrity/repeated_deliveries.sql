WITH contents AS (
    SELECT delivery_id, count(*) AS n_records,
           list_sort(list(json_array(distibutor_id, state, gender, age, salary)::VARCHAR)) AS content
    FROM (SELECT DISTINCT * FROM distributor_rows)
    GROUP BY delivery_id
)
SELECT delivery_id, min(delivery_id) OVER (PARTITION BY content) AS first_delivery_id, n_records,
       coalesce(replaces_id <> delivery_id, false) AS declared
FROM contents LEFT JOIN deliveries USING (delivery_id)
QUALIFY delivery_id <> first_delivery_id
