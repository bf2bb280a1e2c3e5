WITH lists AS (SELECT list_name, list(DISTINCT allowed_value) AS members FROM allowed_values GROUP BY list_name),
cells AS (
    SELECT sender, unnest(['states', 'genders', 'ages', 'nothing']) AS list_name,
           unnest([state, gender, age, state]) AS value
    FROM distributor_rows LEFT JOIN deliveries USING (delivery_id)
), tested AS (
    SELECT *, value IS NULL OR coalesce(list_contains(members, value), false) AS outcome
    FROM cells LEFT JOIN lists USING (list_name)
)
SELECT sender, list_name, {{counts}},
       count(DISTINCT value) FILTER (NOT outcome) AS n_unlisted,
       coalesce(max(len(members)), 0) - count(DISTINCT value) FILTER (outcome) AS n_unused,
       {{result}} AS result
FROM tested
GROUP BY sender, list_name
