SELECT min(serial_no) AS first_serial_no, order_date, sales_qty, sales_amount, currency, user_id,
       r_id, count(*) AS n_copies, sales_amount * (count(*) - 1) AS excess_amount
FROM dated_orders WHERE user_id IS NOT NULL AND r_id IS NOT NULL
GROUP BY order_date, sales_qty, sales_amount, currency, user_id, r_id HAVING count(*) > 1
