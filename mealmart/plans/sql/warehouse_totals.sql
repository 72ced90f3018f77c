-- What a first load of all ten folders stages, refuses and loads.
WITH staged AS (
    SELECT 'complete_master_table' AS table_name, sales_amount::BIGINT AS amount,
           length(currency) > 10 OR length(gender) > 20 AS refused
    FROM complete_master_table
    UNION ALL
    SELECT 'orders_users_master', sales_amount, length(currency) > 10 OR length(gender) > 20
    FROM orders_users_master
    UNION ALL
    SELECT 'menu_restaurant_master', NULL,
           length(menu_id) > 50 OR length(f_id) > 50 OR length(veg_or_non_veg) > 20
    FROM menu_restaurant_master
    UNION ALL
    SELECT 'food_metadata', NULL, length(f_id) > 50 OR length(veg_or_non_veg) > 20
    FROM food_metadata
    UNION ALL SELECT 'restaurant_metadata', NULL, false FROM restaurant_metadata
    UNION ALL SELECT 'restaurant_menu_summary', NULL, false FROM restaurant_menu_summary
    UNION ALL SELECT 'user_behavior_summary', total_spent, false FROM user_behavior_summary
    UNION ALL SELECT 'restaurant_performance', total_revenue, false FROM restaurant_performance
    UNION ALL SELECT 'city_restaurant_summary', NULL, city IS NULL FROM city_restaurant_summary
    UNION ALL SELECT 'menu_price_analysis', NULL, false FROM menu_price_analysis
), manifest(table_name, has_amount) AS (
    VALUES ('complete_master_table', true), ('orders_users_master', true),
           ('user_behavior_summary', true), ('restaurant_performance', true),
           ('menu_restaurant_master', false), ('food_metadata', false),
           ('restaurant_metadata', false), ('restaurant_menu_summary', false),
           ('city_restaurant_summary', false), ('menu_price_analysis', false)
)
SELECT m.table_name, if(m.table_name LIKE '%master%', 'append', 'overwrite') AS load_mode,
       'loaded' AS status, count(s.table_name) AS rows_staged,
       count(*) FILTER (refused) AS rows_rejected,
       count(s.table_name) FILTER (refused IS NOT TRUE) AS rows_loaded,
       if(has_amount, coalesce(sum(amount), 0), NULL)::BIGINT AS amount_staged,
       if(has_amount, coalesce(sum(amount) FILTER (refused IS NOT TRUE), 0), NULL)::BIGINT
           AS amount_loaded
FROM manifest m LEFT JOIN staged s ON m.table_name = s.table_name
GROUP BY m.table_name, has_amount
