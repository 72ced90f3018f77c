SELECT table_name, n_rows, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'restaurant_menu_summary' AS table_name, count(*) AS n_rows,
           sum(total_menu_items) AS total
    FROM restaurant_menu_summary
    UNION ALL SELECT 'food_metadata', count(*), count(item) FROM food_metadata
    UNION ALL SELECT 'restaurant_metadata', count(*), count(rating) FROM restaurant_metadata
    UNION ALL SELECT 'user_behavior_summary', count(*), sum(total_spent) FROM user_behavior_summary
    UNION ALL
    SELECT 'city_restaurant_summary', count(*), sum(total_restaurants) FROM city_restaurant_summary
)
