SELECT feed, exported_at::DATE AS export_day, count(DISTINCT serial_no) AS n_rows,
       count(*) - count(DISTINCT serial_no) AS n_redelivered,
       count(DISTINCT serial_no) FILTER (incomplete) AS n_incomplete
FROM (
    SELECT 'order_feed' AS feed, serial_no, exported_at, false AS incomplete FROM order_feed
    UNION ALL
    SELECT 'restaurant_updates', serial_no, exported_at, id IS NULL FROM restaurant_updates
    UNION ALL
    SELECT 'menu_updates', serial_no, exported_at, menu_id IS NULL OR r_id IS NULL OR f_id IS NULL
    FROM menu_updates
    UNION ALL
    SELECT 'user_updates', serial_no, exported_at, user_id IS NULL FROM user_updates
)
GROUP BY feed, export_day
