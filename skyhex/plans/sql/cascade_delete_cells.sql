SELECT history_id, cell, fetched_at
FROM weather_history JOIN weather_current USING (cell)
WHERE last_updated IS NULL
   OR last_updated >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 7 DAY
