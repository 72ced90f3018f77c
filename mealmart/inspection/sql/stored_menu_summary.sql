SELECT * FROM restaurant_menu_summary
