WITH limits AS (
    SELECT bt_cat, measure, count(*) AS n_train,
           list(value ORDER BY value)[(count(*) + 99) // 100] AS lowest,
           list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS highest
    FROM {{rate_cells: rate_baseline}}
    WHERE value IS NOT NULL
    GROUP BY bt_cat, measure
    HAVING count(*) >= 20
)
SELECT limits.bt_cat, limits.measure, n_train, lowest::DOUBLE AS low, highest::DOUBLE AS high,
       count(value) AS n_rows, count(*) FILTER (value BETWEEN lowest AND highest) AS n_match,
       if(n_rows > 0 AND 100 * n_match >= 97 * n_rows, 'Success', 'Failure') AS result
FROM limits
LEFT JOIN {{rate_cells: rate_candidate}} AS cell
  ON cell.bt_cat IS NOT DISTINCT FROM limits.bt_cat AND cell.measure = limits.measure
GROUP BY limits.bt_cat, limits.measure, n_train, lowest, highest
