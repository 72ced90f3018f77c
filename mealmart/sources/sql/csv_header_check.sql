SELECT file_path,
       CASE WHEN names[2:] = expected THEN 'ok'
            WHEN names = expected THEN 'no_row_number'
            WHEN list_sort(names[2:]) = list_sort(expected) THEN 'reordered'
            ELSE 'mismatch' END AS verdict,
       n_records
FROM (
    SELECT file_path, entity, count(*) FILTER (is_record) AS n_records,
           arg_min([replace(lower(trim(coalesce(t, ''), ' ')), ' ', '_') FOR t IN texts], line_id)
               FILTER (line_no = 1) AS names
    FROM split_lines GROUP BY file_path, entity
) JOIN file_layouts USING (entity)
