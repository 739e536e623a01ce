SELECT cell, lat, lon, TIMESTAMPTZ '2025-03-12 00:10:00+00' AS fetched_at, body AS payload,
       last_updated AS previous_update, reason = 'unknown' AS new_cell
FROM stale_traffic JOIN successful_answers USING (cell) LEFT JOIN centres USING (cell)
