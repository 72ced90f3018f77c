SELECT serial_no, rating AS raw,
       TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) AS result
FROM restaurants
