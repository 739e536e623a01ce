SELECT icao24, ts, c.clean AS callsign, lat, lon, cell, w.last_updated AS weather_ts, label, temp_k
FROM distinct_states s
LEFT JOIN fresh_current w USING (cell)
LEFT JOIN callsigns c ON c.reported = s.callsign
WHERE cell IS NOT NULL AND ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 20 MINUTE
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY ts DESC) = 1
