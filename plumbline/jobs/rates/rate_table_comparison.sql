SELECT measure,
       count(*) FILTER (side = 'baseline') AS n_left_only,
       count(*) FILTER (side = 'candidate') AS n_right_only,
       if(count(side) = 0, 'Success', 'Failure') AS result
FROM (SELECT unnest({{measures}}) AS measure) LEFT JOIN {{rate_differences}} USING (measure)
GROUP BY measure
