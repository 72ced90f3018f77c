-- The orders of the export that state a real day.
SELECT *, date_trunc('month', order_date)::DATE AS order_month
FROM orders_with_details WHERE exported_at IS NULL AND stated_date IS NOT NULL
