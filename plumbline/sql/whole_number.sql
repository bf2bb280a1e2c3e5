-- The text $1 as a number cut toward zero, or null.
CASE WHEN NOT regexp_matches($1, '[eE]') THEN trunc({{number: $1}})::BIGINT END
