SELECT r.*, count(o.r_id) AS n_orders,
       coalesce(sum(sales_amount) FILTER (currency = 'INR'), 0)::BIGINT AS inr_revenue
FROM clean_restaurant r LEFT JOIN clean_orders o ON r.id = o.r_id
GROUP BY ALL
