WITH tested AS (
    SELECT table_name, column_name, value, {{number: value}} AS number,
           unnest(['complete', 'upper', 'trimmed', 'non_negative', 'positive']) AS kind,
           unnest([value IS NOT NULL,
                   value IS NULL OR value = upper(value),
                   value IS NULL OR value = trim(value, ' '),
                   number IS NULL OR number >= 0,
                   value IS NULL OR ({{whole_number: value}} > 0) IS TRUE]) AS outcome
    FROM {{text_cells}}
), counted AS (
    SELECT table_name, column_name, kind, {{counts}}, 2 * count(number) > count(value) AS numeric
    FROM tested
    GROUP BY table_name, column_name, kind
), drafts AS (
    SELECT column_name, kind, (100 * n_match // n_rows - 1)::INT AS min_percent
    FROM counted
    WHERE table_name = 'rate_baseline' AND 100 * n_match >= 95 * n_rows
      AND (kind = 'complete' OR numeric = (kind IN ('non_negative', 'positive')))
)
SELECT column_name, kind, min_percent, coalesce(n_rows, 0) AS n_rows, coalesce(n_match, 0) AS n_match,
       if(100 * n_match >= min_percent * n_rows, 'Success', 'Failure') AS result
FROM drafts LEFT JOIN (FROM counted WHERE table_name = 'rate_candidate') USING (column_name, kind)
