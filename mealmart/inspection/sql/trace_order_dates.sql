SELECT serial_no, exported.order_date AS raw, tidy.order_date AS result
FROM food_orders exported JOIN tidy_orders tidy USING (serial_no) WHERE exported_at IS NULL
