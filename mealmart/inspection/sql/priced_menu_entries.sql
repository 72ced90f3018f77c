SELECT r_id, menu_id, f_id, price FROM clean_menu
