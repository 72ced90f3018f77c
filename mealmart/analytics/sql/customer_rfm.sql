SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY inr_spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT user_id, (DATE '2024-09-30' - max(order_date))::INTEGER AS recency_days,
           count(*) AS n_orders,
           coalesce(sum(sales_amount) FILTER (currency = 'INR'), 0)::BIGINT AS inr_spent
    FROM dated_orders WHERE user_id IS NOT NULL AND order_date <= DATE '2024-09-30'
    GROUP BY user_id
)
