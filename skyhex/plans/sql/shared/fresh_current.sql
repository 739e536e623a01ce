SELECT * FROM current_fields
WHERE last_updated >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 60 MINUTE
