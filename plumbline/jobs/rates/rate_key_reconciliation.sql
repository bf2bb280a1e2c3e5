WITH versions AS (
    SELECT *, 1 AS side FROM {{rate_numbers: rate_baseline}}
    UNION
    SELECT *, 2 FROM {{rate_numbers: rate_candidate}}
), paired AS (
    SELECT {{rate_key}}, count(*) FILTER (side = 1) AS n_baseline, count(*) FILTER (side = 2) AS n_candidate,
           first(numbers) FILTER (side = 1) AS earlier, first(numbers) FILTER (side = 2) AS later
    FROM versions
    GROUP BY {{rate_key}}
)
SELECT {{rate_key}}, n_baseline, n_candidate,
       CASE WHEN n_baseline = 0 THEN 'added'
            WHEN n_candidate = 0 THEN 'removed'
            WHEN n_baseline > 1 OR n_candidate > 1 THEN 'ambiguous'
            WHEN differing <> [] THEN 'changed'
            ELSE 'unchanged' END AS status,
       if(status = 'changed', list_sort(differing), []) AS changed_measures
FROM (
    SELECT *, list_filter({{measures}}, lambda name, i: earlier[i] IS DISTINCT FROM later[i]) AS differing FROM paired
)
