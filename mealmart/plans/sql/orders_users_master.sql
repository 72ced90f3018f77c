SELECT * EXCLUDE (serial_no, exported_at, stated_date)
FROM orders_with_customers WHERE exported_at IS NULL
