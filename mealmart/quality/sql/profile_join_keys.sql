WITH keys(table_name, key_column, value) AS (
    SELECT 'orders', 'user_id', user_id::VARCHAR FROM clean_orders
    UNION ALL SELECT 'orders', 'r_id', r_id::VARCHAR FROM clean_orders
    UNION ALL SELECT 'menu', 'r_id', r_id::VARCHAR FROM clean_menu
    UNION ALL SELECT 'menu', 'f_id', f_id FROM clean_menu
    UNION ALL SELECT 'users', 'user_id', user_id::VARCHAR FROM clean_users
    UNION ALL SELECT 'restaurant', 'id', id::VARCHAR FROM clean_restaurant
    UNION ALL SELECT 'food', 'f_id', f_id FROM clean_food
), profiled(table_name, key_column) AS (
    VALUES ('orders', 'user_id'), ('orders', 'r_id'), ('menu', 'r_id'), ('menu', 'f_id'),
           ('users', 'user_id'), ('restaurant', 'id'), ('food', 'f_id')
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(max(n) FILTER (value IS NULL), 0) AS n_null, count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS max_rows_per_key
FROM profiled
LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (table_name, key_column)
GROUP BY ALL
