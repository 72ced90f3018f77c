SELECT menu_id, r_id, f_id, cuisine AS menu_cuisine, price, item, veg_or_non_veg
FROM clean_menu JOIN clean_food USING (f_id)
