SELECT city, available_cuisines FROM city_restaurant_summary
