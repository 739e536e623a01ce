SELECT icao24, ts, cell,
       last(callsign ORDER BY snapshot_id, pos) FILTER (callsign IS NOT NULL) AS callsign,
       last_updated AS weather_ts, label
FROM state_objects JOIN grid USING (lat, lon) JOIN fresh_current USING (cell)
WHERE icao24 IS NOT NULL AND ts IS NOT NULL
GROUP BY icao24, ts, cell, last_updated, label
