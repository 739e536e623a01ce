SELECT snapshot_id, pos, region_code, ts, s.icao24, c.clean AS callsign, s.latitude AS lat,
       s.longitude AS lon, s.velocity, s.vertical_rate, s.on_ground
FROM (
    SELECT *, CAST(generate_subscripts(states, 1) - 1 AS INTEGER) AS pos, unnest(states) AS s
    FROM region_snapshots
) LEFT JOIN callsigns c ON c.reported = s.callsign
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
