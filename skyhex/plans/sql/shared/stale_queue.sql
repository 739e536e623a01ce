SELECT cell, last_updated, row_number() OVER (ORDER BY last_updated NULLS FIRST, cell) AS place
FROM weather_current
WHERE last_updated IS NULL
   OR last_updated < TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 30 MINUTE
