WITH paid AS (
    SELECT * FROM tidy_orders WHERE exported_at IS NULL AND r_id IS NOT NULL AND sales_amount > 0
), fences AS (
    SELECT r_id, currency,
           4 * quantile_cont(sales_amount, 0.75) - 3 * quantile_cont(sales_amount, 0.25)
               AS upper_fence
    FROM paid GROUP BY r_id, currency HAVING count(*) >= 20
)
SELECT serial_no, r_id, currency, sales_amount, upper_fence
FROM paid JOIN fences USING (r_id, currency) WHERE sales_amount > upper_fence
