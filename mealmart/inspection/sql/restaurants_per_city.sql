SELECT city, total_restaurants FROM city_restaurant_summary
