WITH placed AS (
    SELECT user_id, r_id, order_date, order_date > min(order_date) OVER there AS is_reorder,
           count(*) OVER there AS n_there, max(order_date) OVER there AS last_there
    FROM dated_orders WHERE user_id IS NOT NULL AND r_id IS NOT NULL
    WINDOW there AS (PARTITION BY user_id, r_id)
), spaced AS (
    SELECT *,
        nullif(order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date), 0)
                  AS gap
    FROM placed
)
SELECT user_id, count(*) AS n_orders, count(DISTINCT order_date) AS n_order_days,
       median(gap) AS median_gap_days, max(gap)::INTEGER AS longest_gap_days,
       avg(is_reorder::INTEGER) AS reorder_share,
       first(r_id ORDER BY n_there DESC, last_there DESC, r_id) AS favourite_r_id
FROM spaced GROUP BY user_id
