SELECT icao24, ts, callsign, lat, lon, cell, on_ground, velocity, heading, vert_rate, geo_altitude,
       baro_altitude, strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hour
FROM vector_states ANTI JOIN aircraft_states USING (icao24, ts)
WHERE icao24 IS NOT NULL AND ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 20 MINUTE
QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_id, pos) = 1
