SELECT table_name, load_mode, status, rows_loaded AS n_loaded, rows_rejected AS n_rejected
FROM (SELECT * FROM load_masters UNION ALL SELECT * FROM load_summaries)
