SELECT serial_no, exported.sales_amount AS raw, tidy.sales_amount AS result
FROM food_orders exported JOIN tidy_orders tidy USING (serial_no) WHERE exported_at IS NULL
