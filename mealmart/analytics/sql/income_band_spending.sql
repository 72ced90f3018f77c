WITH entries AS (
    SELECT user_id, replace(lower(trim(monthly_income, ' ')), ',', '') AS entry,
           regexp_extract_all(entry, '[0-9]+(?:\.[0-9]+)?')::DOUBLE[] AS numbers
    FROM winning_user_rows
), incomes AS (
    SELECT user_id,
           CASE WHEN len(numbers) >= 2 THEN (numbers[1] + numbers[2]) / 2
                WHEN len(numbers) = 1 THEN numbers[1] / if(entry LIKE 'under%', 2, 1)
                WHEN entry = 'no earnings' THEN 0 END AS income
    FROM entries
)
SELECT if(income >= 100000, 100000, floor(income / 10000) * 10000)::INTEGER AS income_band,
       count(DISTINCT i.user_id) AS n_users, count(sales_amount) AS n_orders,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_spent, avg(sales_amount) AS avg_order_value
FROM incomes i LEFT JOIN clean_orders o ON i.user_id = o.user_id AND o.currency = 'INR'
GROUP BY ALL
