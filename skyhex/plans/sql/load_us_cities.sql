WITH changes AS (
    SELECT id AS city_id, name, state, country, coord.lat, coord.lon
    FROM city_docs
    WHERE country = 'US' AND id IS NOT NULL AND coord.lat IS NOT NULL AND coord.lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_id DESC) = 1
)
SELECT n.*, c.cell, if(c.city_id IS NULL, 'inserted', 'updated') AS action
FROM changes n LEFT JOIN cities_us c ON c.city_id = n.city_id
UNION ALL
SELECT *, 'kept' FROM cities_us WHERE city_id NOT IN (SELECT city_id FROM changes)
