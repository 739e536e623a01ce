SELECT DISTINCT ON (cell) * FROM weather_raw
WHERE cell IN (SELECT cell FROM aircraft_states)
ORDER BY fetched_at DESC NULLS LAST, doc_id DESC
