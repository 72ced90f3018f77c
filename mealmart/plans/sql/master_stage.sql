SELECT 'menu_restaurant_master' AS table_name, count(*) AS rows_in,
       count(*) FILTER (f_id NOT IN (SELECT f_id FROM clean_food)
                        OR r_id NOT IN (SELECT id FROM clean_restaurant)) AS unmatched_rows,
       (SELECT count(*) FROM menu_restaurant_master) AS rows_written, NULL::BIGINT AS total_amount
FROM clean_menu
UNION ALL
SELECT 'orders_users_master', count(*), count(*) - count(u.user_id), count(*),
       coalesce(sum(sales_amount), 0)::BIGINT
FROM clean_orders o LEFT JOIN clean_users u ON o.user_id = u.user_id
UNION ALL
SELECT 'complete_master_table', count(*), count(*) - count(r.id), count(*),
       coalesce(sum(sales_amount), 0)::BIGINT
FROM clean_orders o LEFT JOIN clean_restaurant r ON o.r_id = r.id
