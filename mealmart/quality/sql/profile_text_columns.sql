WITH cells AS (
    SELECT 'food' AS table_name, column_name, cell FROM clean_food
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (f_id, item, veg_or_non_veg))
    UNION ALL SELECT 'restaurant', column_name, cell FROM clean_restaurant
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (name, city, cuisine, lic_no, link, address, menu)
    )
    UNION ALL SELECT 'menu', column_name, cell FROM clean_menu
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (menu_id, f_id, cuisine))
    UNION ALL SELECT 'users', column_name, cell FROM clean_users
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        name, email, password, gender, marital_status, occupation, educational_qualifications
    ))
    UNION ALL SELECT 'orders', 'currency', currency FROM clean_orders
), text_columns AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM (VALUES
        ('food', 'f_id item veg_or_non_veg'),
        ('restaurant', 'name city cuisine lic_no link address menu'),
        ('menu', 'menu_id f_id cuisine'),
        ('users', 'name email password gender marital_status occupation'),
        ('users', 'educational_qualifications'),
        ('orders', 'currency')
    ) listed (table_name, names)
)
SELECT table_name, column_name, count(cells.column_name) AS n_rows,
       count(cells.column_name) - count(cell) AS n_null, count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (regexp_matches(cell, '^[ \t\r\n\x{A0}]|[ \t\r\n\x{A0}]$')) AS n_padded,
       max(length(cell))::INTEGER AS longest
FROM text_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
