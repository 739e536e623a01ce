SELECT cell, last_updated, weather
FROM weather_current
WHERE last_updated IS NOT NULL AND weather IS NOT NULL
