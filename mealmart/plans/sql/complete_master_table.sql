SELECT * EXCLUDE (serial_no, exported_at, stated_date)
FROM orders_with_details WHERE exported_at IS NULL
