-- The text $1 if it is one JSON object, else null. DuckDB also takes NaN and trailing commas.
CASE WHEN json_valid($1) AND regexp_matches($1, '^\s*\x7b')
          AND NOT regexp_matches(regexp_replace($1, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]\x7d]')
     THEN $1 END
