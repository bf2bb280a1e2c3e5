WITH records AS (SELECT DISTINCT * FROM distributor_rows),
daily AS (
    SELECT recorded_at::DATE AS day, rule_no, {{counts}}, {{result}} AS result
    FROM {{tested: records}}
    GROUP BY day, rule_no
)
SELECT *, (sum(n_rows) OVER so_far)::BIGINT AS total_rows, (sum(n_match) OVER so_far)::BIGINT AS total_match
FROM daily
WINDOW so_far AS (PARTITION BY rule_no ORDER BY day NULLS FIRST)
