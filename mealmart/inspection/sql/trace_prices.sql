SELECT serial_no, price AS raw,
       CASE WHEN price IS NULL THEN 0 WHEN isfinite(price) THEN abs(price) END AS result
FROM menus
