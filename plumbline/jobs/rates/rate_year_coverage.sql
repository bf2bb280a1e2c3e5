WITH series AS (
    SELECT book_id, lob, payer_type, bt_cat, mr_line_com_bt, list({{whole_number: bench_year}}) AS years
    FROM {{rate_rows: rate_candidate}}
    GROUP BY ALL
)
SELECT * FROM (
    SELECT * EXCLUDE (years),
           list_filter(range(2019, 2025), lambda due: NOT list_contains(years, due))::INT[] AS missing_years,
           list_filter(range(2019, 2025),
               lambda due: len(list_filter(years, lambda y: y = due)) > 1)::INT[] AS repeated_years,
           len(list_filter(years, lambda y: (y BETWEEN 2019 AND 2024) IS NOT TRUE)) AS n_stray
    FROM series
)
WHERE missing_years <> [] OR repeated_years <> [] OR n_stray > 0
