SELECT s.callsign AS reported, c.clean AS callsign, count(*) AS n_states
FROM aircraft_states s LEFT JOIN callsigns c ON c.reported = s.callsign
GROUP BY ALL
