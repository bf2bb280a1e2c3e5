-- A rule's counts, aggregated from the column outcome.
count(outcome) AS n_rows, count(*) FILTER (outcome) AS n_match
