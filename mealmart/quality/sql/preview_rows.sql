SELECT 'menu' AS table_name, row_number() OVER (ORDER BY menu_id)::INTEGER AS row_no, *
FROM preview_menu
UNION ALL BY NAME
SELECT 'orders' AS table_name,
       row_number() OVER (ORDER BY user_id, r_id, sales_amount)::INTEGER AS row_no, *
FROM preview_orders
