SELECT gender, marital_status, occupation, TRY_CAST(floor(age / 10) * 10 AS INTEGER) AS age_band,
       count(*) AS n_orders, sum(sales_amount)::BIGINT AS total_spent,
       avg(sales_amount) AS avg_order_value
FROM orders_users_master GROUP BY ALL
