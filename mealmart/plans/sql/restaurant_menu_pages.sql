SELECT r_id, (position + 99) // 100 AS page_no, list(menu_id ORDER BY menu_id) AS menu_ids
FROM (SELECT *, row_number() OVER (PARTITION BY r_id ORDER BY menu_id) AS position FROM clean_menu)
GROUP BY r_id, page_no
