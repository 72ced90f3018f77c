SELECT r_id, menu_ids FROM restaurant_menu_summary
