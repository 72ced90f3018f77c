WITH counted(table_name, key_column, n_rows, n_keys, n_distinct) AS (
    SELECT 'food_metadata', 'f_id', count(*), count(f_id), count(DISTINCT f_id) FROM food_metadata
    UNION ALL
    SELECT 'restaurant_metadata', 'id', count(*), count(id), count(DISTINCT id)
    FROM restaurant_metadata
    UNION ALL
    SELECT 'restaurant_menu_summary', 'r_id', count(*), count(r_id), count(DISTINCT r_id)
    FROM restaurant_menu_summary
    UNION ALL
    SELECT 'city_restaurant_summary', 'city', count(*), count(city), count(DISTINCT city)
    FROM city_restaurant_summary
)
SELECT table_name, key_column, n_rows, n_rows - n_keys AS null_keys,
       n_keys - n_distinct AS dup_keys,
       null_keys = 0 AND dup_keys = 0 AS passed
FROM counted
