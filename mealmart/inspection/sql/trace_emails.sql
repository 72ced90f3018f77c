SELECT serial_no, email AS raw, lower(trim(email, ' ')) AS result FROM app_users
