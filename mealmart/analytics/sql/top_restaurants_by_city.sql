SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY total_revenue DESC, r_id NULLS LAST)::INTEGER
           AS city_rank,
       r_id, restaurant_name, total_revenue
FROM restaurant_performance QUALIFY city_rank <= 3
