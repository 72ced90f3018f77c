SELECT * EXCLUDE (link, address, menu) FROM clean_restaurant
