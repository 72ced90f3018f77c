SELECT * FROM foods
WHERE serial_no IN (SELECT min(serial_no) FROM foods WHERE f_id IS NOT NULL GROUP BY f_id)
