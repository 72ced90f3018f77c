SELECT DISTINCT id AS r_id, trim(piece, ' ') AS tag
FROM (SELECT id, unnest(string_split(cuisine, ',')) AS piece FROM clean_restaurant)
WHERE tag <> ''
