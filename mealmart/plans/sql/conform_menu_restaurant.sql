SELECT * REPLACE (TRY_CAST(round(price) AS INTEGER) AS price, rating::DOUBLE AS rating)
FROM menu_restaurant_master
