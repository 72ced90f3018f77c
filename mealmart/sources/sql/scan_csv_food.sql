SELECT line_id, wholes[1] AS serial_no, texts[2] AS f_id, texts[3] AS item,
       texts[4] AS veg_or_non_veg
FROM split_lines WHERE entity = 'food' AND is_record
