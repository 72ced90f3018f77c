SELECT r_id, avg_menu_price FROM restaurant_menu_summary
