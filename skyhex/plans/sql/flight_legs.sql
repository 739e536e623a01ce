WITH steps AS (
    SELECT icao24, ts, lat, lon, lag(lat) OVER along AS lat0, lag(lon) OVER along AS lon0
    FROM leg_states
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
    WINDOW along AS (PARTITION BY icao24, leg ORDER BY ts)
), distances AS (
    SELECT icao24, ts,
           2 * 6371.0088 * asin(sqrt(least(1,
               pow(sin(radians(lat - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)
           ))) AS km
    FROM steps
    WHERE lat0 IS NOT NULL
)
SELECT icao24, min(ts) AS leg_start, max(ts) AS leg_end, count(*) AS n_states,
       count(DISTINCT cell) AS n_cells,
       first(clean ORDER BY ts) FILTER (clean IS NOT NULL) AS callsign,
       max(baro_altitude) FILTER (isfinite(baro_altitude)) AS max_altitude,
       coalesce(sum(km), 0) AS distance_km
FROM leg_states s
LEFT JOIN distances USING (icao24, ts)
LEFT JOIN callsigns c ON c.reported = s.callsign
GROUP BY icao24, leg
