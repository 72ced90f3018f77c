SELECT * FROM restaurants
WHERE serial_no IN (SELECT min(serial_no) FROM restaurants WHERE id IS NOT NULL GROUP BY id)
