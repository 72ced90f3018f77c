SELECT coalesce(tag, 'Unknown') AS cuisine, count(*) AS n_orders,
       count(DISTINCT r_id) AS n_restaurants, sum(sales_amount)::BIGINT AS total_revenue,
       avg(nullif(rating, 0)) AS avg_rating
FROM complete_master_table LEFT JOIN restaurant_tags USING (r_id)
GROUP BY ALL
