WITH visits AS (
    SELECT cell, icao24 FROM aircraft_states
    WHERE ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 1 HOUR
), nearby AS (
    SELECT cell, icao24 FROM visits
    UNION SELECT neighbour, icao24 FROM visits JOIN neighbours USING (cell)
)
SELECT city_id, g.cell, w.label, count(n.icao24) AS n_aircraft
FROM cities_us JOIN grid g USING (lat, lon)
LEFT JOIN fresh_current w ON w.cell = g.cell
LEFT JOIN nearby n ON n.cell = g.cell
GROUP BY ALL
