SELECT serial_no, cost AS raw, regexp_replace(cost, '[^0-9]', '', 'g') AS result FROM restaurants
