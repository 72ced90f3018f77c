SELECT f_id, trim(item, ' ') AS item, upper(trim(veg_or_non_veg, ' ')) AS veg_or_non_veg
FROM winning_dish_rows
