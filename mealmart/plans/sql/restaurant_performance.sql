SELECT r_id, restaurant_name, city, count(*) AS n_orders, sum(sales_qty)::BIGINT AS total_qty,
       sum(sales_amount)::BIGINT AS total_revenue, avg(sales_amount) AS avg_order_value,
       count(DISTINCT user_id) AS unique_customers
FROM complete_master_table GROUP BY ALL
