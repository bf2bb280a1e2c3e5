-- The rows of $1 with the list broken_rules and the flag bad.
(SELECT * EXCLUDE (outcomes),
        list_filter(range(17), lambda n: outcomes[n + 1] IS FALSE)::INT[] AS broken_rules,
        list_contains(outcomes, false) AS bad
 FROM (SELECT *, {{outcomes}} AS outcomes FROM $1))
