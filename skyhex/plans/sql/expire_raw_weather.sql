SELECT doc_id, cell, units, fetched_at, payload
FROM weather_raw
WHERE fetched_at IS NULL OR fetched_at >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 30 DAY
