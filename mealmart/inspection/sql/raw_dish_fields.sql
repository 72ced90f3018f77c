SELECT * EXCLUDE (serial_no) FROM foods
