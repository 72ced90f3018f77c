WITH numbers(entity, place, name, kind) AS (
    SELECT entity, 1, 'serial_no', 'bigint' FROM file_layouts
    UNION ALL
    VALUES ('restaurant', 2, 'id', 'bigint'), ('menu', 3, 'r_id', 'bigint'),
           ('menu', 6, 'price', 'double'), ('users', 2, 'user_id', 'bigint'),
           ('users', 6, 'age', 'int'), ('users', 12, 'family_size', 'int'),
           ('orders', 3, 'sales_qty', 'int'), ('orders', 4, 'sales_amount', 'int'),
           ('orders', 6, 'user_id', 'bigint'), ('orders', 7, 'r_id', 'bigint')
), unreadable AS (
    SELECT line_id, arg_min(name, place) AS leftmost
    FROM split_lines JOIN numbers USING (entity)
    WHERE texts[place] IS NOT NULL
      AND CASE kind WHEN 'double' THEN decimals[place] IS NULL
                    WHEN 'int' THEN TRY_CAST(wholes[place] AS INTEGER) IS NULL
                    ELSE wholes[place] IS NULL END
    GROUP BY line_id
), headers AS (
    SELECT file_path, arg_min(line_text, line_id) AS header
    FROM csv_lines WHERE line_no = 1 GROUP BY file_path
), judged AS (
    SELECT line_id, file_path, line_text, leftmost,
           CASE WHEN verdict <> 'ok' THEN 'bad_header'
                WHEN line_text = header THEN 'repeated_header'
                WHEN has_open_quote THEN 'open_quote'
                WHEN len(texts) < len(expected) + 1 THEN 'too_few_fields'
                WHEN len(texts) > len(expected) + 1 THEN 'too_many_fields'
                WHEN leftmost IS NOT NULL THEN 'bad_number' END AS reason
    FROM split_lines
    JOIN file_layouts USING (entity)
    JOIN csv_header_check USING (file_path)
    LEFT JOIN headers USING (file_path)
    LEFT JOIN unreadable USING (line_id)
    WHERE is_record
)
SELECT line_id, file_path, line_text, reason,
       if(reason = 'bad_number', leftmost, NULL) AS bad_column
FROM judged WHERE reason IS NOT NULL
