WITH single_years AS (
    SELECT * FROM (
        SELECT book_id, json_array(lob, payer_type, bt_cat, mr_line_com_bt)::VARCHAR AS series,
               {{whole_number: bench_year}} AS year, numbers
        FROM {{rate_numbers: rate_candidate}}
    )
    WHERE year IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY book_id, series, year) = 1
), cells AS (
    SELECT book_id, series, year,
           unnest(['cptlm', 'uptlm', 'cptwm', 'uptwm', 'aclm', 'acwm']) AS trend,
           unnest(list_select(numbers, [1, 2, 5, 6, 3, 7])) AS level,
           unnest(list_select(numbers, [9, 11, 13, 15, 17, 19])) AS ahead,
           unnest(list_select(numbers, [10, 12, 14, 16, 18, 20])) AS back
    FROM single_years
)
SELECT book_id, trend, {{counts}}, {{result}} AS result
FROM (
    SELECT book_id, trend,
           (abs(12 * earlier.ahead - (later.level - earlier.level)) <= 0.0012
            AND abs(earlier.ahead + later.back) <= 0.0001) IS TRUE AS outcome
    FROM cells AS earlier JOIN cells AS later USING (book_id, series, trend)
    WHERE later.year = earlier.year + 1
)
GROUP BY book_id, trend
