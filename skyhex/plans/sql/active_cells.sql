SELECT cell, count(DISTINCT icao24) AS n_aircraft
FROM aircraft_states
WHERE cell IS NOT NULL AND ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 20 MINUTE
GROUP BY cell
