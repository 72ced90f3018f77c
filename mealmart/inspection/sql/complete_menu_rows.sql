SELECT * FROM menus WHERE menu_id IS NOT NULL AND r_id IS NOT NULL AND f_id IS NOT NULL
