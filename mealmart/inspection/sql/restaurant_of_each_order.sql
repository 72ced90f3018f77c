SELECT serial_no, r_id, restaurant_name, city, rating, rating_count, restaurant_avg_cost,
       restaurant_cuisine, lic_no, link
FROM orders_with_details WHERE exported_at IS NULL
