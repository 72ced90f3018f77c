-- The orders of the export, and those of the feed that the export does not have.
SELECT * FROM orders_with_customers
WHERE exported_at IS NULL OR serial_no NOT IN (SELECT serial_no FROM food_orders)
