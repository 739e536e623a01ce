WITH stored AS (
    SELECT icao24, ts, cell,
           last(callsign ORDER BY hit_id) FILTER (callsign IS NOT NULL) AS callsign
    FROM flight_hits
    GROUP BY icao24, ts, cell
)
SELECT icao24, ts, cell, coalesce(n.callsign, s.callsign) AS callsign, weather_ts, weather,
       s.icao24 IS NOT NULL AS existed
FROM latest_region_hits n LEFT JOIN stored s USING (icao24, ts, cell)
