SELECT icao24, ts, callsign, lat, lon, cell, on_ground, velocity, heading, vert_rate, geo_altitude,
       baro_altitude, count(*) OVER (PARTITION BY icao24, ts) AS n_vectors
FROM vector_states
WHERE icao24 IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_id, pos) = 1
