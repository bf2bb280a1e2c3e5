SELECT hour_start, count(*) AS n_records, count(*) FILTER (bad) AS n_bad,
       count(*) FILTER (arrived_at > hour_start + INTERVAL 3 HOUR) AS n_late, 5 * n_bad > n_records AS alert
FROM (SELECT *, date_trunc('hour', recorded_at) AS hour_start FROM {{records}} WHERE recorded_at IS NOT NULL)
GROUP BY hour_start
