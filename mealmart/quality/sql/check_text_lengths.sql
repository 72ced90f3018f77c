WITH limits(table_name, column_name, max_allowed) AS (
    VALUES ('complete_master_table', 'currency', 10), ('complete_master_table', 'gender', 20),
           ('orders_users_master', 'currency', 10), ('orders_users_master', 'gender', 20),
           ('menu_restaurant_master', 'menu_id', 50), ('menu_restaurant_master', 'f_id', 50),
           ('menu_restaurant_master', 'veg_or_non_veg', 20),
           ('food_metadata', 'f_id', 50), ('food_metadata', 'veg_or_non_veg', 20)
), texts(table_name, column_name, value) AS (
    SELECT 'complete_master_table', unnest(['currency', 'gender']), unnest([currency, gender])
    FROM complete_master_table
    UNION ALL
    SELECT 'orders_users_master', unnest(['currency', 'gender']), unnest([currency, gender])
    FROM orders_users_master
    UNION ALL
    SELECT 'menu_restaurant_master', unnest(['menu_id', 'f_id', 'veg_or_non_veg']),
           unnest([menu_id, f_id, veg_or_non_veg])
    FROM menu_restaurant_master
    UNION ALL
    SELECT 'food_metadata', unnest(['f_id', 'veg_or_non_veg']), unnest([f_id, veg_or_non_veg])
    FROM food_metadata
)
SELECT table_name, column_name, max_allowed, count(value) AS n_values,
       count(*) FILTER (length(value) > max_allowed) AS n_too_long,
       max(length(value))::INTEGER AS longest
FROM limits LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name, max_allowed
