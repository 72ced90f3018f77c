SELECT user_id, r_id, sales_amount FROM clean_orders ORDER BY ALL NULLS LAST LIMIT 5
