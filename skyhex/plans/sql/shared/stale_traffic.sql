SELECT s.cell,
       CASE WHEN c.cell IS NULL THEN 'unknown'
            WHEN c.last_updated IS NULL THEN 'never_fetched' ELSE 'old' END AS reason,
       c.last_updated, count(DISTINCT s.icao24) AS n_aircraft
FROM aircraft_states s LEFT JOIN weather_current c ON c.cell = s.cell
WHERE s.cell IS NOT NULL
  AND s.ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 20 MINUTE
  AND (c.last_updated IS NULL
       OR c.last_updated < TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 45 MINUTE)
GROUP BY ALL
