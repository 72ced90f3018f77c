SELECT menu_cuisine, veg_or_non_veg, count(*) AS n_items, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, median(price) AS median_price
FROM menu_restaurant_master GROUP BY ALL
