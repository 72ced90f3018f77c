SELECT city, count(*) AS total_restaurants, avg(rating::DOUBLE) AS avg_city_rating,
       avg(cost) AS avg_city_cost, list_sort(list_distinct(list(cuisine))) AS available_cuisines
FROM clean_restaurant GROUP BY city
