-- The rate table $1 as its key, also as one text, and its 20 measures as a list of numbers.
(SELECT {{rate_key}}, json_array({{rate_key}})::VARCHAR AS rate_key,
        list_transform(list_value(*COLUMNS('^(lm_|wm_)|_trd$')), lambda cell: {{number: cell}}) AS numbers
 FROM {{rate_rows: $1}})
