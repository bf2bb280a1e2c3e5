-- DuckDB's levenshtein counts bytes, so the edits are spelt out on code points.
WITH known AS (SELECT DISTINCT distibutor_id AS id FROM distributor_registry),
unregistered AS (SELECT distibutor_id AS id FROM distributor_rows WHERE distibutor_id IS NOT NULL EXCEPT FROM known),
known_cuts AS (
    SELECT id, gap, left(id, gap - 1) || substr(id, gap + 1) AS rest
    FROM (SELECT id, unnest(range(1, length(id) + 1)) AS gap FROM known)
), unregistered_cuts AS (
    SELECT id, gap, left(id, gap - 1) || substr(id, gap + 1) AS rest
    FROM (SELECT id, unnest(range(1, length(id) + 1)) AS gap FROM unregistered)
), neighbours(id, candidate) AS (
    SELECT u.id, k.id FROM unregistered_cuts AS u JOIN known_cuts AS k USING (gap, rest)
    UNION SELECT u.id, k.id FROM unregistered_cuts AS u JOIN known AS k ON u.rest = k.id
    UNION SELECT u.id, k.id FROM unregistered AS u JOIN known_cuts AS k ON u.id = k.rest
)
SELECT id AS distibutor_id, count(candidate) AS n_candidates, min(candidate) AS suggestion
FROM unregistered LEFT JOIN neighbours USING (id)
GROUP BY id
