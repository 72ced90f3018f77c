-- The orders of the export and of the feed with their customer details.
SELECT o.*, coalesce(u.name, 'Unknown User') AS user_name,
       coalesce(u.email, 'unknown@example.com') AS email, coalesce(u.age, 0) AS age,
       coalesce(u.gender, 'UNKNOWN') AS gender,
       coalesce(u.marital_status, 'Unknown') AS marital_status,
       coalesce(u.occupation, 'Unknown') AS occupation,
       coalesce(u.monthly_income, 0) AS monthly_income
FROM tidy_orders o LEFT JOIN clean_users u ON o.user_id = u.user_id
