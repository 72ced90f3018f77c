SELECT user_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, password, age,
       upper(trim(gender, ' ')) AS gender, trim(marital_status, ' ') AS marital_status,
       trim(occupation, ' ') AS occupation,
       TRY_CAST(regexp_replace(monthly_income, '[^0-9]', '', 'g') AS INTEGER) AS monthly_income,
       educational_qualifications, family_size
FROM app_users
WHERE serial_no IN (SELECT serial_no FROM winning_user_rows)
