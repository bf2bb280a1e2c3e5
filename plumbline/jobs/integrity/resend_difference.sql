WITH resends AS (SELECT delivery_id, replaces_id FROM deliveries WHERE replaces_id <> delivery_id),
versions AS (
    SELECT delivery_id AS resend_id, unnest([replaces_id, delivery_id]) AS delivery_id FROM resends
), tuples AS (
    SELECT resend_id, count(*) FILTER (delivery_id <> resend_id) AS a, count(*) FILTER (delivery_id = resend_id) AS b
    FROM versions JOIN (SELECT DISTINCT * FROM distributor_rows) USING (delivery_id)
    GROUP BY resend_id, distibutor_id, state, gender, age, salary
)
SELECT delivery_id, replaces_id,
       coalesce(sum(least(a, b)), 0)::BIGINT AS n_kept,
       sum(greatest(a - b, 0))::BIGINT AS n_removed,
       sum(greatest(b - a, 0))::BIGINT AS n_added,
       coalesce(bool_and(a > 0 AND b > 0), true) AS same_set
FROM resends LEFT JOIN tuples ON resend_id = delivery_id
GROUP BY delivery_id, replaces_id
