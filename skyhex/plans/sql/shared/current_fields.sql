SELECT c.*, p.* EXCLUDE (body), coalesce(p.condition, 'Unknown') AS label
FROM weather_current c LEFT JOIN payloads p ON p.body = c.weather
