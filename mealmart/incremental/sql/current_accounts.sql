-- The accounts after all upserts and erasures, with clean values.
SELECT user_id, if(is_erased, NULL, trim(name, ' ')) AS name,
       if(is_erased, NULL, lower(trim(email, ' '))) AS email,
       if(is_erased, NULL, password) AS password, age,
       upper(trim(gender, ' ')) AS gender, trim(marital_status, ' ') AS marital_status,
       trim(occupation, ' ') AS occupation,
       TRY_CAST(regexp_replace(monthly_income, '[^0-9]', '', 'g') AS INTEGER) AS monthly_income,
       educational_qualifications, family_size
FROM (
    SELECT *, user_id IN (SELECT user_id FROM erased_users) AS is_erased
    FROM (
        SELECT * FROM app_users WHERE serial_no IN (SELECT serial_no FROM winning_user_rows)
        UNION ALL BY NAME
        SELECT * FROM user_updates WHERE user_id IS NOT NULL AND upper(trim(action, ' ')) = 'UPSERT'
    )
)
QUALIFY 1 = row_number()
    OVER (PARTITION BY user_id ORDER BY exported_at DESC NULLS LAST, serial_no DESC)
