SELECT user_id, unique_restaurants FROM user_behavior_summary
