SELECT id, name, city, coalesce(n_items, 0) AS n_items, veg_share, avg_price, n_orders, inr_revenue,
       inr_revenue / nullif(sum(inr_revenue) OVER (PARTITION BY city), 0) AS city_share,
       rank() OVER (PARTITION BY city ORDER BY inr_revenue DESC) AS city_rank
FROM restaurants_with_sales
LEFT JOIN (
    SELECT r_id AS id, count(*) AS n_items,
           avg(CASE veg_or_non_veg WHEN 'VEG' THEN 1 WHEN 'NON-VEG' THEN 0 END) AS veg_share,
           avg(price) FILTER (price > 0) AS avg_price
    FROM menu_restaurant_master GROUP BY r_id
) USING (id)
