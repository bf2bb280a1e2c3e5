-- Each landed file that has a header: its line, its lower-case names and the file columns it lacks.
(SELECT file_id, header_no, names,
        list_filter(['distibutor_id', 'state', 'gender', 'age', 'salary'],
                    lambda wanted: len(list_filter(names, lambda name: name = wanted)) <> 1) AS lacking
 FROM (SELECT file_id, line_no AS header_no,
              {{csv_fields: translate(line_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')}} AS names
       FROM landed_lines
       WHERE trim(line_text, ' ') <> ''
       QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)))
