WITH sales AS (
    SELECT city, r_id, order_month, sum(sales_amount) AS revenue
    FROM dated_orders WHERE r_id IS NOT NULL AND currency = 'INR' GROUP BY ALL
), year_before AS (
    SELECT city, r_id, (order_month + INTERVAL 1 YEAR)::DATE AS order_month, revenue AS earlier
    FROM sales
)
SELECT city, order_month, count(revenue + earlier) AS n_comparable,
       coalesce(sum(revenue) FILTER (earlier IS NOT NULL), 0)::BIGINT AS comparable_revenue,
       coalesce(sum(earlier) FILTER (revenue IS NOT NULL), 0)::BIGINT AS comparable_prior_revenue,
       coalesce(sum(revenue) FILTER (earlier IS NULL), 0)::BIGINT AS gained_revenue,
       coalesce(sum(earlier) FILTER (revenue IS NULL), 0)::BIGINT AS lost_revenue,
       comparable_revenue / nullif(comparable_prior_revenue, 0) AS growth_ratio
FROM sales FULL JOIN year_before USING (city, r_id, order_month)
WHERE order_month IN (SELECT order_month FROM sales INTERSECT SELECT order_month FROM year_before)
GROUP BY city, order_month
