SELECT serial_no, currency AS raw, coalesce(trim(currency, ' '), '') = '' AS result FROM food_orders
