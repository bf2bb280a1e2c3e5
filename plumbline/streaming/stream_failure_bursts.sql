WITH gaps AS (
    SELECT sender, recorded_at, broken_rules,
           recorded_at > lag(recorded_at) OVER (PARTITION BY sender ORDER BY recorded_at)
               + INTERVAL 30 MINUTE AS after_gap
    FROM {{records}} JOIN deliveries USING (delivery_id)
    WHERE bad AND recorded_at IS NOT NULL
)
SELECT sender, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_bad,
       list_sort(list_distinct(flatten(list(broken_rules)))) AS broken_rules
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sender ORDER BY recorded_at) AS burst FROM gaps)
GROUP BY sender, burst
HAVING count(*) >= 5
