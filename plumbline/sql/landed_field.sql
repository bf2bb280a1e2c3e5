-- The value under the header name $1, as a column of that name.
CASE WHEN NOT list_contains(lacking, '$1') THEN nullif(fields[list_position(names, '$1')], '') END AS $1
