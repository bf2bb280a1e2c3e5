WITH cells AS (
    SELECT book_id, column_name, value, {{number: value}} AS number, {{whole_number: value}} AS whole
    FROM rate_candidate UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (book_id))))
), tested AS (
    SELECT *, 'whole_range' AS kind, (whole BETWEEN 2019 AND 2024) IS TRUE AS outcome FROM cells
    WHERE column_name = 'bench_year'
    UNION ALL
    SELECT *, 'non_negative', (number < 0) IS NOT TRUE FROM cells WHERE column_name SIMILAR TO '[lw]m_.*'
    UNION ALL
    SELECT *, 'positive', value IS NULL OR (whole > 0) IS TRUE FROM cells WHERE column_name IN ('lm_aupt', 'wm_aupt')
    UNION ALL
    SELECT *, 'range', (number BETWEEN -0.5 AND 0.5) IS TRUE FROM cells WHERE column_name SIMILAR TO '.[cu]pt.*_trd'
)
SELECT book_id, column_name, kind, {{counts}}, {{result}} AS result
FROM tested
GROUP BY book_id, column_name, kind
