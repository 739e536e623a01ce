SELECT history_id, cell, fetched_at, weather
FROM weather_history h
WHERE fetched_at >= TIMESTAMPTZ '2025-03-11 22:10:00+00'
  AND EXISTS (
      SELECT 1 FROM aircraft_states s
      WHERE s.cell = h.cell AND s.ts >= TIMESTAMPTZ '2025-03-11 23:10:00+00'
  )
