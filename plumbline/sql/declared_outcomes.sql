-- The outcome of each usable declared rule on each row that it covers; one null if it covers none.
(WITH cells AS MATERIALIZED {{text_cells}},
 known_columns AS (
    SELECT 'distributor_rows' AS table_name, ['distibutor_id', 'state', 'gender', 'age', 'salary'] AS names
    UNION ALL
    SELECT unnest(['rate_baseline', 'rate_candidate']),
           ['lob', 'payer_type', 'bt_cat', 'mr_line_com_bt', 'bench_year'] || {{measures}}),
 usable AS (
    SELECT * FROM check_rules JOIN known_columns USING (table_name)
    WHERE list_contains(names, lower(column_name))
      AND (where_column IS NULL OR list_contains(names, lower(where_column)))
      AND CASE WHEN kind = 'listed' THEN list_name IS NOT NULL
               WHEN kind IN ('range', 'whole_range') THEN low IS NOT NULL AND high IS NOT NULL
               WHEN kind = 'equal' THEN low IS NOT NULL
               ELSE kind IN ('complete', 'upper', 'trimmed', 'blank', 'absent', 'non_negative', 'positive') END),
 covered AS (
    SELECT rule.*, cell.file_id, cell.value, {{number: cell.value}} AS number, {{whole_number: cell.value}} AS whole
    FROM usable AS rule
    JOIN cells AS cell ON cell.table_name = rule.table_name AND cell.column_name = lower(rule.column_name)
    LEFT JOIN cells AS scope
      ON scope.table_name = rule.table_name AND scope.row_no = cell.row_no
          AND scope.column_name = lower(rule.where_column)
    WHERE rule.where_column IS NULL OR scope.value = rule.where_value),
 tested AS (
    SELECT rule_id, file_id, coalesce(CASE kind
        WHEN 'complete' THEN value IS NOT NULL
        WHEN 'listed' THEN value IS NULL OR member.allowed_value IS NOT NULL
        WHEN 'upper' THEN value IS NULL OR value = upper(value)
        WHEN 'trimmed' THEN value IS NULL OR value = trim(value, ' ')
        WHEN 'blank' THEN value IS NULL OR value = ''
        WHEN 'absent' THEN value IS NULL
        WHEN 'range' THEN number BETWEEN low AND high
        WHEN 'whole_range' THEN whole BETWEEN low AND high
        WHEN 'equal' THEN number = low
        WHEN 'non_negative' THEN number IS NULL OR number >= 0
        WHEN 'positive' THEN value IS NULL OR whole > 0 END, false) AS outcome
    FROM covered
    LEFT JOIN (SELECT DISTINCT * FROM allowed_values) AS member
      ON member.list_name = covered.list_name AND member.allowed_value = covered.value)
 SELECT rule_id, file_id, outcome FROM usable LEFT JOIN tested USING (rule_id))
