SELECT h.*, p.* EXCLUDE (body), coalesce(p.condition, 'Unknown') AS label
FROM weather_history h LEFT JOIN payloads p ON p.body = h.weather
