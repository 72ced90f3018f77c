SELECT relation, key_value, count(*) AS n_rows
FROM (
    SELECT 'menu.f_id' AS relation, f_id AS key_value
    FROM clean_menu ANTI JOIN clean_food USING (f_id)
    UNION ALL
    SELECT 'menu.r_id', r_id::VARCHAR FROM clean_menu ANTI JOIN clean_restaurant ON r_id = id
    UNION ALL
    SELECT 'orders.r_id', r_id::VARCHAR FROM clean_orders ANTI JOIN clean_restaurant ON r_id = id
    UNION ALL
    SELECT 'orders.user_id', user_id::VARCHAR
    FROM clean_orders ANTI JOIN clean_users USING (user_id)
)
WHERE key_value IS NOT NULL GROUP BY ALL
