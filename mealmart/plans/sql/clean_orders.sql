SELECT * EXCLUDE (serial_no, exported_at, stated_date) FROM tidy_orders WHERE exported_at IS NULL
