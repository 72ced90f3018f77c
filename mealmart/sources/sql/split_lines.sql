-- Every line of a known file with its fields as text, as whole numbers and as decimal numbers.
WITH cut AS (
    SELECT *, regexp_extract(file_path, '/(food|restaurant|menu|users|orders)\.csv$', 1) AS entity,
           regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"?|[^,]*)', 1) AS pieces
    FROM csv_lines
), unquoted AS (
    SELECT *, [
        nullif(if(p LIKE '"%',
                  replace(regexp_extract(p, '^"((?:\\"|[^"])*)', 1), '\"', '"'), p), '')
        FOR p IN pieces
    ] AS texts
    FROM cut WHERE entity <> ''
)
SELECT * EXCLUDE (pieces),
       line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record,
       regexp_full_match(replace(pieces[-1], '\"', ''), '"[^"]*') AS has_open_quote,
       [TRY_CAST(regexp_extract(t, '^[+-]?[0-9]+$') AS BIGINT) FOR t IN texts] AS wholes,
       [TRY_CAST(regexp_extract(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR t IN texts] AS decimals
FROM unquoted
