SELECT * EXCLUDE (serial_no, exported_at) FROM tidy_listings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, serial_no DESC) = 1
