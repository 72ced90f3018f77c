SELECT line_id, wholes[1] AS serial_no, wholes[2] AS id, texts[3] AS name, texts[4] AS city,
       texts[5] AS rating, texts[6] AS rating_count, texts[7] AS cost, texts[8] AS cuisine,
       texts[9] AS lic_no, texts[10] AS link, texts[11] AS address, texts[12] AS menu
FROM split_lines WHERE entity = 'restaurant' AND is_record
