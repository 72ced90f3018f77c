SELECT user_id, first_order_date, last_order_date FROM user_behavior_summary
