SELECT * FROM tidy_menu_entries
QUALIFY 1 = row_number()
    OVER (PARTITION BY menu_id ORDER BY exported_at DESC NULLS LAST, serial_no DESC)
