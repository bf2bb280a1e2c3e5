WITH clean AS (
    SELECT *, TRY_CAST({{whole_number: age}} AS INT) AS whole_age,
           count(*) OVER (PARTITION BY distibutor_id, state) AS in_state
    FROM {{records}}
    WHERE NOT bad
)
SELECT distibutor_id, count(*) AS n_records,
       count(DISTINCT state)::INT AS n_states, count(DISTINCT gender)::INT AS n_genders,
       min(whole_age) AS min_age, max(whole_age) AS max_age,
       first(state ORDER BY in_state DESC, state) AS usual_state
FROM clean
GROUP BY distibutor_id
HAVING n_states > 1 OR n_genders > 1 OR max_age > min_age + 1
