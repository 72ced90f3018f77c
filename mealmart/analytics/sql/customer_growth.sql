WITH active AS (
    SELECT DISTINCT user_id, order_month, min(order_month) OVER (PARTITION BY user_id) AS joined
    FROM dated_orders WHERE user_id IS NOT NULL
), expected AS (
    SELECT user_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month FROM active
)
SELECT order_month, count(a.user_id) AS n_active, count(*) FILTER (order_month = joined) AS n_new,
       count(*) FILTER (a.user_id = e.user_id) AS n_retained,
       count(*) FILTER (e.user_id IS NULL AND order_month > joined) AS n_returning,
       count(*) FILTER (a.user_id IS NULL) AS n_lapsed
FROM active a FULL JOIN expected e USING (user_id, order_month)
GROUP BY order_month HAVING n_active > 0
