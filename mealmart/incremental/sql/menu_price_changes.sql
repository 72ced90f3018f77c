SELECT *, new_price / old_price AS price_ratio
FROM (
    SELECT serial_no, menu_id, r_id, exported_at,
           lag(price) OVER (PARTITION BY menu_id ORDER BY exported_at NULLS FIRST, serial_no)
               AS old_price,
           price AS new_price
    FROM tidy_menu_entries WHERE price > 0
)
WHERE old_price <> new_price
