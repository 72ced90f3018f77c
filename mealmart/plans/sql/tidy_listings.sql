-- The winning rows of the export, which have no exported_at, and all updates, with clean values.
SELECT serial_no, exported_at, id, trim(name, ' ') AS name, trim(city, ' ') AS city,
       TRY_CAST(regexp_replace(rating, '[^0-9.]', '', 'g') AS FLOAT) AS rating,
       TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS INTEGER) AS rating_count,
       TRY_CAST(regexp_replace(cost, '[^0-9]', '', 'g') AS INTEGER) AS cost,
       trim(cuisine, ' ') AS cuisine, lic_no, link, address, menu
FROM (
    SELECT * FROM winning_restaurant_rows
    UNION ALL BY NAME
    SELECT DISTINCT * FROM restaurant_updates WHERE id IS NOT NULL
)
