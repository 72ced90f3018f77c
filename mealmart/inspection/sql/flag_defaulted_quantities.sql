SELECT serial_no, sales_qty AS raw, coalesce(sales_qty, -1) < 0 AS result FROM food_orders
