SELECT o.serial_no, o.exported_at, o.order_date, o.sales_qty, o.sales_amount, o.currency, o.user_id,
       o.r_id, h.version_no, h.name, h.city, h.rating, h.cost, h.cuisine
FROM tidy_orders o LEFT JOIN restaurant_history h
    ON o.r_id = h.id AND o.exported_at >= coalesce(h.valid_from, '-infinity')
                     AND o.exported_at < coalesce(h.valid_to, 'infinity')
WHERE o.exported_at IS NOT NULL
