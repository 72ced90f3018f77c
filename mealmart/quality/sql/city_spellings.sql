SELECT city, first_value(city) OVER commonest_first AS usual_spelling, n_restaurants
FROM (
    SELECT city, count(*) AS n_restaurants,
           regexp_replace(upper(lower(city)), '[^\p{L}\p{M}\p{N}]', '', 'g') AS letters
    FROM clean_restaurant GROUP BY city
)
WHERE letters <> ''
WINDOW commonest_first AS (PARTITION BY letters ORDER BY n_restaurants DESC, city)
QUALIFY city <> usual_spelling
