-- The menu entries of the export and of the updates whose dish and restaurant are listed.
SELECT m.serial_no, m.exported_at, m.menu_id, m.r_id, m.f_id, m.cuisine AS menu_cuisine, m.price,
       f.item, f.veg_or_non_veg, r.name AS restaurant_name, r.city, r.rating, r.rating_count,
       r.cost AS restaurant_avg_cost, r.cuisine AS restaurant_cuisine, r.lic_no, r.link
FROM tidy_menu_entries m
JOIN clean_food f ON m.f_id = f.f_id
JOIN clean_restaurant r ON m.r_id = r.id
