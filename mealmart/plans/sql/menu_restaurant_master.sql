SELECT * EXCLUDE (serial_no, exported_at) FROM menu_entries_with_details WHERE exported_at IS NULL
