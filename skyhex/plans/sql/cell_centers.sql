SELECT cell, lat, lon
FROM (SELECT cell FROM weather_current UNION SELECT cell FROM aircraft_states)
LEFT JOIN centres USING (cell)
WHERE cell IS NOT NULL
