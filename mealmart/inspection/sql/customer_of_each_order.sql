SELECT serial_no, user_id, user_name, email, age, gender, marital_status, occupation, monthly_income
FROM orders_with_customers WHERE exported_at IS NULL
