SELECT o.* EXCLUDE (r_id), o.r_id, coalesce(r.name, 'Unknown Restaurant') AS restaurant_name,
       coalesce(r.city, 'Unknown City') AS city, coalesce(r.rating::DOUBLE, 0) AS rating,
       coalesce(r.rating_count, 0) AS rating_count, coalesce(r.cost, 0) AS restaurant_avg_cost,
       coalesce(r.cuisine, 'Unknown') AS restaurant_cuisine, r.lic_no, r.link
FROM orders_users_master o JOIN current_listings r ON o.r_id = r.id
WHERE r.id NOT IN (SELECT id FROM clean_restaurant)
