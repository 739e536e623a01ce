WITH reports AS (
    SELECT state_id, icao24, ts, callsign, lat, lon FROM aircraft_states
), boxed AS (
    SELECT * FROM reports WHERE lat BETWEEN 33.5 AND 41 AND lon BETWEEN -97 AND -84.5
)
SELECT 'box' AS request_name, * FROM boxed
UNION ALL
SELECT 'box_at_time', * FROM boxed WHERE ts = TIMESTAMPTZ '2025-03-12 00:05:00+00'
UNION ALL
SELECT 'aircraft', * FROM reports WHERE icao24 IN (SELECT icao24 FROM flight_hits)
