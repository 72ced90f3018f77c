SELECT * FROM warehouse_totals WHERE load_mode = 'append'
