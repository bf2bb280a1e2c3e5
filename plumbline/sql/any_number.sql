-- The text $1 as a double of any magnitude, or null.
CASE WHEN regexp_full_match($1, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
     THEN TRY_CAST(trim($1, ' ' || chr(9)) AS DOUBLE) END
