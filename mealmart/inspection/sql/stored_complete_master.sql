SELECT * FROM complete_master_table
