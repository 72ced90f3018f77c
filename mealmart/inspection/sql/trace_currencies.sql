SELECT serial_no, exported.currency AS raw, tidy.currency AS result
FROM food_orders exported JOIN tidy_orders tidy USING (serial_no) WHERE exported_at IS NULL
