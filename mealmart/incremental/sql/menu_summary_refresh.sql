SELECT r_id, list(menu_id ORDER BY menu_id) AS menu_ids, avg(price) AS avg_menu_price,
       count(*) AS total_menu_items
FROM current_menu GROUP BY r_id
