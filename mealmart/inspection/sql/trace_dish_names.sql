SELECT serial_no, item AS raw, trim(item, ' ') AS result FROM foods
