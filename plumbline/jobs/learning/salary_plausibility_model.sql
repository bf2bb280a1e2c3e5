WITH earners AS (
    SELECT record_id, state, {{whole_number: age}} AS whole_age, {{number: salary}}::DOUBLE AS pay,
           arrived_at < DATE '2025-02-01' AS training
    FROM {{records}}
    WHERE NOT bad AND pay >= 1
), model AS (
    SELECT state, regr_intercept(ln(pay), whole_age) AS a, regr_slope(ln(pay), whole_age) AS b
    FROM earners
    WHERE training
    GROUP BY state
    HAVING count(DISTINCT whole_age) >= 2
)
SELECT record_id, state, exp(a + b * whole_age) AS expected_salary,
       coalesce(pay > 10 * expected_salary OR pay < expected_salary / 10, false) AS implausible
FROM earners LEFT JOIN model USING (state)
WHERE NOT training
