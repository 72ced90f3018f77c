SELECT * EXCLUDE (password) FROM app_users
WHERE serial_no IN (SELECT min(serial_no) FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id)
