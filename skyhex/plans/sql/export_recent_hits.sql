SELECT hit_id, icao24, callsign, ts, cell, weather_ts, weather, CAST(ts AS DATE) AS dt,
       CAST(hour(ts) AS INTEGER) AS hour
FROM flight_hits
WHERE ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 60 MINUTE
