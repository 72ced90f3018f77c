SELECT serial_no, monthly_income AS raw,
       TRY_CAST(regexp_replace(monthly_income, '[^0-9]', '', 'g') AS INTEGER) AS result
FROM app_users
