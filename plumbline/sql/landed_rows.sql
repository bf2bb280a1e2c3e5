-- The data lines of the landed files, read under their headers.
(SELECT file_id, line_no, lacking, len(fields) - len(names) AS surplus,
        {{landed_field: distibutor_id}}, {{landed_field: state}}, {{landed_field: gender}},
        {{landed_field: age}}, {{landed_field: salary}}
 FROM (SELECT *, {{csv_fields: line_text}} AS fields FROM landed_lines WHERE trim(line_text, ' ') <> '')
 JOIN {{landed_files}} USING (file_id)
 WHERE line_no > header_no)
