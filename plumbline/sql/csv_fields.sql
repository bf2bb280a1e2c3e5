-- The values of the CSV line $1. Empty ones stay empty text.
list_transform(
    regexp_extract_all($1 || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)
