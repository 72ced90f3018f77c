SELECT * FROM warehouse_totals
WHERE load_mode = 'overwrite'
  AND table_name NOT IN ('restaurant_performance', 'menu_price_analysis')
UNION ALL BY NAME
SELECT unnest(['restaurant_performance', 'menu_price_analysis']) AS table_name,
       'overwrite' AS load_mode, 'failed' AS status
