WITH o AS (
    SELECT * FROM scan_csv_orders ANTI JOIN csv_quarantine USING (line_id)
), u AS (
    SELECT * FROM scan_csv_users ANTI JOIN csv_quarantine USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY serial_no NULLS LAST, line_id) = 1
), r AS (
    SELECT * FROM scan_csv_restaurant ANTI JOIN csv_quarantine USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY serial_no NULLS LAST, line_id) = 1
)
SELECT o.line_id,
       CASE WHEN coalesce(trim(order_date, ' '), '') = '' THEN DATE '2024-12-31'
            WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND order_date >= '0001'
            THEN TRY_CAST(order_date AS DATE) END AS order_date,
       if(sales_qty >= 0, sales_qty, 1) AS sales_qty,
       if(sales_amount >= 0, sales_amount, 0) AS sales_amount,
       coalesce(nullif(upper(trim(currency, ' ')), ''), 'INR') AS currency,
       o.user_id,
       coalesce(trim(u.name, ' '), 'Unknown User') AS user_name,
       coalesce(lower(trim(email, ' ')), 'unknown@example.com') AS email,
       coalesce(age, 0) AS age,
       coalesce(upper(trim(gender, ' ')), 'UNKNOWN') AS gender,
       coalesce(trim(marital_status, ' '), 'Unknown') AS marital_status,
       coalesce(trim(occupation, ' '), 'Unknown') AS occupation,
       coalesce(TRY_CAST(regexp_replace(monthly_income, '[^0-9]', '', 'g') AS INTEGER), 0)
           AS monthly_income,
       o.r_id,
       coalesce(trim(r.name, ' '), 'Unknown Restaurant') AS restaurant_name,
       coalesce(trim(city, ' '), 'Unknown City') AS city,
       coalesce(TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT)::DOUBLE, 0) AS rating,
       coalesce(TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS INTEGER), 0)
           AS rating_count,
       coalesce(TRY_CAST(regexp_replace(cost, '[^0-9]', '', 'g') AS INTEGER), 0)
           AS restaurant_avg_cost,
       coalesce(trim(cuisine, ' '), 'Unknown') AS restaurant_cuisine,
       lic_no, link
FROM o LEFT JOIN u ON o.user_id = u.user_id LEFT JOIN r ON o.r_id = r.id
