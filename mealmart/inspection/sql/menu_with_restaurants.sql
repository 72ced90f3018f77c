SELECT menu_id, r_id, f_id, m.cuisine AS menu_cuisine, price, name AS restaurant_name, city, rating,
       rating_count, cost AS restaurant_avg_cost, r.cuisine AS restaurant_cuisine, lic_no, link
FROM clean_menu m JOIN clean_restaurant r ON r_id = id
