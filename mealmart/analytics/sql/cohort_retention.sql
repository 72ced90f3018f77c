WITH members AS (
    SELECT user_id, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated_orders WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM dated_orders JOIN members USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
