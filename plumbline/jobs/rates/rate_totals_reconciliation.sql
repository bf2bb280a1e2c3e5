WITH amounts AS (
    SELECT *, {{number: lm_acpmpm}} AS amount
    FROM (SELECT *, 1 AS side FROM {{rate_rows: rate_baseline}}
          UNION ALL SELECT *, 2 FROM {{rate_rows: rate_candidate}})
)
SELECT book_id, bt_cat, bench_year,
       count(*) FILTER (side = 1) AS n_baseline, count(*) FILTER (side = 2) AS n_candidate,
       round(sum(amount) FILTER (side = 1))::BIGINT AS baseline_total,
       round(sum(amount) FILTER (side = 2))::BIGINT AS candidate_total,
       if(n_baseline = n_candidate AND baseline_total IS NOT DISTINCT FROM candidate_total,
          'Success', 'Failure') AS result
FROM amounts
GROUP BY book_id, bt_cat, bench_year
