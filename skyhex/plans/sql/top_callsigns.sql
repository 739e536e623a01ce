SELECT *, CAST(row_number() OVER (ORDER BY n_hits DESC, callsign) AS INTEGER) AS place
FROM (
    SELECT coalesce(callsign, 'UNKNOWN') AS callsign, count(*) AS n_hits
    FROM flight_hits
    WHERE ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 60 MINUTE
    GROUP BY 1
)
QUALIFY place <= 15
