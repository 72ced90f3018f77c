WITH first_lines AS (
    SELECT file_path, line_text AS header,
           [replace(lower(trim(coalesce(t, ''), ' ')), ' ', '_') FOR t IN texts] AS names
    FROM split_lines WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_id) = 1
)
SELECT line_id, file_path,
       [texts[list_position(names, name)] FOR name IN expected] AS field_values,
       [name FOR name IN expected IF list_position(names, name) IS NULL] AS absent_columns
FROM split_lines
JOIN file_layouts USING (entity)
JOIN csv_header_check USING (file_path)
LEFT JOIN first_lines USING (file_path)
WHERE is_record AND verdict <> 'ok' AND line_text IS DISTINCT FROM header
