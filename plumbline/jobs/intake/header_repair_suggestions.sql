WITH cells AS (
    SELECT file_id, lacking, field_no::INT AS field_no, names[field_no] AS name, nullif(fields[field_no], '') AS value
    FROM (
        SELECT *, {{csv_fields: line_text}} AS fields, unnest(range(1, len(names) + 1)) AS field_no
        FROM landed_lines JOIN {{landed_files}} USING (file_id)
        WHERE line_no > header_no AND trim(line_text, ' ') <> ''
    )
), unclaimed AS (
    SELECT *, unnest(lacking) AS column_name, {{number: value}} AS number, {{whole_number: value}} AS whole
    FROM cells
    WHERE name NOT IN ('distibutor_id', 'state', 'gender', 'age', 'salary') OR list_contains(lacking, name)
)
SELECT file_id, column_name, field_no, nullif(name, '') AS field_name, count(*) AS n_rows,
       count(*) FILTER (CASE column_name
           WHEN 'distibutor_id' THEN value IN (SELECT distibutor_id FROM distributor_registry)
           WHEN 'state' THEN value IN ('PARIS', 'INDIA', 'OKLAHOMA')
           WHEN 'gender' THEN value IN ('M', 'F')
           WHEN 'age' THEN whole BETWEEN 0 AND 100
           WHEN 'salary' THEN number >= 0 AND number NOT BETWEEN 1 AND 100 END) AS n_match
FROM unclaimed
GROUP BY file_id, column_name, field_no, name
HAVING 100 * n_match >= 70 * n_rows
QUALIFY row_number() OVER (PARTITION BY file_id, column_name ORDER BY n_match DESC, field_no) = 1
