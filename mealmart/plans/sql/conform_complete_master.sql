SELECT *, NULL::VARCHAR AS menu_id, NULL::VARCHAR AS f_id, NULL::VARCHAR AS menu_cuisine,
       NULL::INTEGER AS price, NULL::VARCHAR AS item, NULL::VARCHAR AS veg_or_non_veg
FROM complete_master_table
