SELECT * EXCLUDE (serial_no, exported_at) FROM tidy_listings WHERE exported_at IS NULL
