SELECT min(h.hit_id) AS hit_id, icao24, ts, cell,
       last(clean ORDER BY h.hit_id) FILTER (clean IS NOT NULL) AS callsign,
       last(h.weather_ts ORDER BY h.hit_id) AS weather_ts,
       last(h.weather ORDER BY h.hit_id) AS weather,
       count(*) AS n_rows
FROM flight_hits h LEFT JOIN callsigns c ON c.reported = h.callsign
GROUP BY icao24, ts, cell
