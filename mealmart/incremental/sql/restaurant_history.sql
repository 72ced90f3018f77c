WITH states AS (
    SELECT *, row(name, city, rating, cost, cuisine) AS state FROM tidy_listings
    QUALIFY serial_no = max(serial_no) OVER (PARTITION BY id, exported_at)
), openings AS (
    SELECT * FROM states
    QUALIFY lag(state) OVER (PARTITION BY id ORDER BY exported_at NULLS FIRST)
        IS DISTINCT FROM state
)
SELECT id, row_number() OVER timeline::INTEGER AS version_no, name, city, rating, cost, cuisine,
       exported_at AS valid_from, lead(exported_at) OVER timeline AS valid_to
FROM openings WINDOW timeline AS (PARTITION BY id ORDER BY exported_at NULLS FIRST)
