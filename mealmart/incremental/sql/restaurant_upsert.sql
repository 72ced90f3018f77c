SELECT fresh.*,
       CASE WHEN stored.id IS NULL THEN 'inserted'
            WHEN fresh IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT * EXCLUDE (link, address, menu) FROM current_listings) AS fresh
LEFT JOIN restaurant_metadata AS stored ON fresh.id = stored.id
