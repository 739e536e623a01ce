SELECT icao24, ts, cell, callsign, history_id, weather_ts, summary AS weather_summary,
       NOT EXISTS (
           SELECT 1 FROM flight_hits h WHERE h.icao24 = m.icao24 AND h.ts = m.ts AND h.cell = m.cell
       ) AS appended
FROM matched_states m
WHERE ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 1 HOUR
