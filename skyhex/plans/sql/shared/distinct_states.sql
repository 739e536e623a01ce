SELECT * FROM aircraft_states
WHERE icao24 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY state_id) = 1
