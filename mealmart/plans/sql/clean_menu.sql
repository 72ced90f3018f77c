SELECT * EXCLUDE (serial_no, exported_at) FROM tidy_menu_entries WHERE exported_at IS NULL
