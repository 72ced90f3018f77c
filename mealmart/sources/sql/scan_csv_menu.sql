SELECT line_id, wholes[1] AS serial_no, texts[2] AS menu_id, wholes[3] AS r_id, texts[4] AS f_id,
       texts[5] AS cuisine, decimals[6] AS price
FROM split_lines WHERE entity = 'menu' AND is_record
