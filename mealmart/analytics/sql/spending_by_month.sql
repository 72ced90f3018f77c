SELECT date_trunc('month', order_date)::DATE AS order_month, currency, count(*) AS n_orders,
       count(DISTINCT user_id) AS n_customers, sum(sales_amount)::BIGINT AS total_spent,
       avg(sales_amount) AS avg_order_value
FROM clean_orders GROUP BY ALL
