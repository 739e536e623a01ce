WITH cells AS (
    SELECT cell, count(*) AS n_hits FROM flight_hits WHERE cell IS NOT NULL GROUP BY cell
), placed AS MATERIALIZED (
    SELECT * FROM cities_us WHERE abs(lat) <= 90 AND abs(lon) <= 180
), distances AS (
    SELECT m.cell, c.city_id, c.name,
           2 * 6371.0088 * asin(sqrt(least(1,
               pow(sin(radians(c.lat - m.lat) / 2), 2)
               + cos(radians(m.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - m.lon) / 2), 2)
           ))) AS distance_km
    FROM cells JOIN centres m USING (cell)
    JOIN placed c ON c.lat BETWEEN m.lat - 0.25 AND m.lat + 0.25
), nearest AS (
    SELECT * FROM distances WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY distance_km, city_id) = 1
)
SELECT * FROM cells LEFT JOIN nearest USING (cell)
