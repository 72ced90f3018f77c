SELECT * FROM foods WHERE f_id IS NOT NULL
