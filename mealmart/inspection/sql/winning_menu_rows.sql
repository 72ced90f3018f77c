SELECT * FROM menus
WHERE serial_no IN (SELECT min(serial_no) FROM menus WHERE menu_id IS NOT NULL GROUP BY menu_id)
