SELECT * EXCLUDE (serial_no, exported_at, stated_date)
FROM orders_with_customers WHERE length(currency) <= 10 AND length(gender) <= 20
