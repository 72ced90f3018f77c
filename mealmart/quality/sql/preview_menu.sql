SELECT menu_id, r_id, f_id, price FROM clean_menu ORDER BY menu_id LIMIT 5
