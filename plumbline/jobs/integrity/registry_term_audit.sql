WITH terms AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY valid_from) AS term_no, distibutor_id, valid_from,
           coalesce(valid_to, DATE 'infinity') AS term_end, term_end <= valid_from AS void
    FROM distributor_registry
), reached AS (
    SELECT *, (SELECT max(earlier.term_end) FROM terms AS earlier
               WHERE earlier.distibutor_id = term.distibutor_id AND earlier.term_no < term.term_no
                   AND NOT earlier.void) AS reach
    FROM terms AS term
)
SELECT distibutor_id, count(*) AS n_terms, count(*) FILTER (void) AS n_void,
       count(*) FILTER (NOT void AND reach > valid_from) AS n_overlapping,
       count(*) FILTER (NOT void AND reach < valid_from) AS n_gaps
FROM reached
GROUP BY distibutor_id
HAVING n_void + n_overlapping + n_gaps > 0
