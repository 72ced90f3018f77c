SELECT lower(name) AS chain_name, count(*) AS n_outlets, count(DISTINCT city) AS n_cities,
       avg(rating::DOUBLE) AS avg_rating, sum(n_orders)::BIGINT AS n_orders,
       sum(inr_revenue)::BIGINT AS inr_revenue,
       first(id ORDER BY s.inr_revenue DESC, id) AS best_r_id
FROM restaurants_with_sales s WHERE name <> '' GROUP BY chain_name HAVING count(*) >= 2
