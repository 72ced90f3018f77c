SELECT user_id, min(user_id) OVER same_email AS main_user_id, count(*) OVER same_email AS n_accounts
FROM clean_users WHERE contains(email, '@')
WINDOW same_email AS (PARTITION BY email)
QUALIFY n_accounts > 1
