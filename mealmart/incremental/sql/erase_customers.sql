WITH named(table_name, user_id, user_name, email, amount, erased_name, erased_email) AS (
    SELECT 'clean_users', user_id, name, email, NULL, NULL, NULL FROM clean_users
    UNION ALL
    SELECT unnest(['orders_users_master', 'complete_master_table']), user_id, user_name, email,
           sales_amount, 'Unknown User', 'unknown@example.com'
    FROM orders_users_master
    UNION ALL
    SELECT 'user_behavior_summary', user_id, name, NULL, total_spent, 'Unknown', NULL
    FROM user_behavior_summary
)
SELECT table_name, named.user_id,
       if(erased.user_id IS NULL, user_name, erased_name) AS user_name,
       if(erased.user_id IS NULL, email, erased_email) AS email,
       count(*) AS n_rows, sum(amount)::BIGINT AS total_amount
FROM named LEFT JOIN erased_users erased ON named.user_id = erased.user_id
GROUP BY 1, 2, 3, 4
