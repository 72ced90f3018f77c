SELECT *,
       sum(revenue) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS revenue_7d,
       sum(revenue) OVER (days RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS revenue_28d,
       sum(revenue) OVER days::BIGINT AS revenue_to_date
FROM (
    SELECT r_id, order_date, count(*) AS n_orders, sum(sales_amount)::BIGINT AS revenue
    FROM dated_orders WHERE r_id IS NOT NULL AND currency = 'INR' GROUP BY ALL
)
WINDOW days AS (PARTITION BY r_id ORDER BY order_date)
