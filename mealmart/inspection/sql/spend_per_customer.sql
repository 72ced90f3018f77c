SELECT user_id, total_spent, total_orders FROM user_behavior_summary
