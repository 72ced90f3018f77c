WITH offers AS (
    SELECT city, f_id, item, r_id, min(price) AS offer
    FROM menu_restaurant_master WHERE price > 0 AND city IS NOT NULL GROUP BY ALL
)
SELECT city, f_id, item, count(*) AS n_restaurants, min(offer) AS min_price,
       first(r_id ORDER BY offer, r_id) AS cheapest_r_id, median(offer) AS median_price,
       median(offer) / overall AS price_index
FROM offers JOIN (SELECT f_id, median(offer) AS overall FROM offers GROUP BY f_id) USING (f_id)
GROUP BY city, f_id, item, overall HAVING count(*) >= 2
