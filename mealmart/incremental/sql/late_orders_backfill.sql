SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) - count(exported_at) AS rows_before, count(exported_at) AS rows_added,
       count(*) AS rows_after, sum(sales_amount)::BIGINT AS amount_after, rows_added > 0 AS touched
FROM orders_to_date GROUP BY order_month
