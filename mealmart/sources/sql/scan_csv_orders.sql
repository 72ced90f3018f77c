SELECT line_id, wholes[1] AS serial_no, texts[2] AS order_date,
       TRY_CAST(wholes[3] AS INTEGER) AS sales_qty, TRY_CAST(wholes[4] AS INTEGER) AS sales_amount,
       texts[5] AS currency, wholes[6] AS user_id, wholes[7] AS r_id
FROM split_lines WHERE entity = 'orders' AND is_record
