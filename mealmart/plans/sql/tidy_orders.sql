-- The orders of the export, which have no exported_at, and those of the feed, with clean values.
-- stated_date is null where order_date was defaulted.
SELECT serial_no, exported_at, stated_date,
       CASE WHEN coalesce(trim(order_date, ' '), '') = '' THEN DATE '2024-12-31'
            ELSE stated_date END AS order_date,
       CASE WHEN sales_qty >= 0 THEN sales_qty ELSE 1 END AS sales_qty,
       CASE WHEN sales_amount >= 0 THEN sales_amount ELSE 0 END AS sales_amount,
       coalesce(nullif(upper(trim(currency, ' ')), ''), 'INR') AS currency,
       user_id, r_id
FROM (
    SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND order_date >= '0001'
                   THEN TRY_CAST(order_date AS DATE) END AS stated_date
    FROM (SELECT * FROM food_orders UNION ALL BY NAME SELECT DISTINCT * FROM order_feed)
)
