SELECT cell, lat, lon, 'standard' AS units, 'provider_current' AS source,
       TIMESTAMPTZ '2025-03-12 00:10:00+00' AS fetched_at, body AS payload
FROM stale_queue JOIN successful_answers USING (cell) LEFT JOIN centres USING (cell)
WHERE place <= 500
