-- The rows of $1, each 17 times, with rule_no and outcome.
(SELECT *, unnest(range(17))::INT AS rule_no, unnest(outcomes) AS outcome
 FROM (SELECT *, {{outcomes}} AS outcomes FROM $1))
