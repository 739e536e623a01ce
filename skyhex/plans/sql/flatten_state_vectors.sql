SELECT snapshot_id, pos, icao24, ts, callsign, lat, lon, cell, on_ground, velocity, heading,
       vert_rate, geo_altitude, baro_altitude
FROM vector_states
