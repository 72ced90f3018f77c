WITH exported(table_name, serial_no, key_value, incomplete, content) AS (
    SELECT 'food', serial_no, f_id, false, [item, veg_or_non_veg] FROM foods
    UNION ALL
    SELECT 'restaurant', serial_no, id::VARCHAR, false,
           [name, city, rating, rating_count, cost, cuisine, lic_no, link, address, menu]
    FROM restaurants
    UNION ALL
    SELECT 'menu', serial_no, menu_id, r_id IS NULL OR f_id IS NULL,
           [r_id::VARCHAR, f_id, cuisine, if(price = 0, '0', price::VARCHAR)]
    FROM menus
    UNION ALL
    SELECT 'users', serial_no, user_id::VARCHAR, false,
           [name, email, password, age::VARCHAR, gender, marital_status, occupation,
            monthly_income, educational_qualifications, family_size::VARCHAR]
    FROM app_users
), compared AS (
    SELECT *, first(serial_no) OVER same_key AS winner, first(content) OVER same_key AS winning,
           key_value IS NOT NULL AND serial_no > winner AS is_repeat
    FROM exported WINDOW same_key AS (PARTITION BY table_name, key_value ORDER BY serial_no)
)
SELECT table_name, serial_no, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key'
            WHEN is_repeat THEN 'repeated_key'
            ELSE 'null_reference' END AS reason,
       if(is_repeat, winner, NULL) AS first_serial_no,
       if(is_repeat, content IS DISTINCT FROM winning, NULL) AS conflicting
FROM compared WHERE key_value IS NULL OR is_repeat OR incomplete
