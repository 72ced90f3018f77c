SELECT serial_no, veg_or_non_veg AS raw, upper(trim(veg_or_non_veg, ' ')) AS result FROM foods
