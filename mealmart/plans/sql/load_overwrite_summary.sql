SELECT city, count(*) AS total_restaurants, avg(rating::DOUBLE) AS avg_city_rating,
       avg(cost) AS avg_city_cost,
       coalesce(string_agg(DISTINCT cuisine, '|' ORDER BY cuisine), '') AS available_cuisines
FROM restaurant_upsert WHERE city IS NOT NULL GROUP BY city
