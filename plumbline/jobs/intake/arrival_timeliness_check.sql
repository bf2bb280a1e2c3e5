SELECT sender, count(*) AS n_records,
       count(*) FILTER (lag_us IS NULL) AS n_undated,
       count(*) FILTER (lag_us < 0) AS n_ahead,
       count(*) FILTER (lag_us > 86400000000) AS n_late,
       (list(lag_us ORDER BY lag_us) FILTER (lag_us >= 0))[(95 * count(*) FILTER (lag_us >= 0) + 99) // 100]
           AS p95_lag_us,
       if(50 * (n_undated + n_ahead + n_late) <= n_records, 'Success', 'Failure') AS result
FROM (SELECT DISTINCT record_id, delivery_id, epoch_us(arrived_at) - epoch_us(recorded_at) AS lag_us
      FROM distributor_rows)
LEFT JOIN deliveries USING (delivery_id)
GROUP BY sender
