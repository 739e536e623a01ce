WITH latest AS (
    SELECT snapshot_id FROM region_snapshots
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY ts DESC, snapshot_id DESC) = 1
)
SELECT s.icao24, s.ts, g.cell,
       last(s.callsign ORDER BY snapshot_id, pos) FILTER (s.callsign IS NOT NULL) AS callsign,
       last(s.lat ORDER BY snapshot_id, pos) AS lat, last(s.lon ORDER BY snapshot_id, pos) AS lon,
       w.last_updated AS weather_ts, w.weather
FROM state_objects s
JOIN latest USING (snapshot_id)
JOIN grid g ON g.lat = s.lat AND g.lon = s.lon
JOIN fresh_current w ON w.cell = g.cell
WHERE s.icao24 IS NOT NULL
GROUP BY s.icao24, s.ts, g.cell, w.last_updated, w.weather
