-- The winning rows of the export, which have no exported_at, and all updates, if complete.
SELECT serial_no, exported_at, menu_id, r_id, f_id, trim(cuisine, ' ') AS cuisine,
       CASE WHEN price IS NULL THEN 0 WHEN isfinite(price) THEN abs(price) END AS price
FROM (SELECT * FROM winning_menu_rows UNION ALL BY NAME SELECT DISTINCT * FROM menu_updates)
WHERE menu_id IS NOT NULL AND r_id IS NOT NULL AND f_id IS NOT NULL
