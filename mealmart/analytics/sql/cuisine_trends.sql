WITH per_tag AS (
    SELECT order_month, coalesce(tag, 'Unknown') AS cuisine, count(*) AS n_orders
    FROM dated_orders LEFT JOIN restaurant_tags USING (r_id) GROUP BY ALL
)
SELECT t.order_month, t.cuisine, t.n_orders, t.n_orders / m.n_orders AS order_share,
       rank() OVER (PARTITION BY t.order_month ORDER BY t.n_orders DESC)::INTEGER AS month_rank,
       t.n_orders / earlier.n_orders AS growth_ratio
FROM per_tag t
JOIN (SELECT order_month, count(*) AS n_orders FROM dated_orders GROUP BY ALL) m USING (order_month)
LEFT JOIN per_tag earlier
    ON earlier.cuisine = t.cuisine AND earlier.order_month + INTERVAL 1 MONTH = t.order_month
