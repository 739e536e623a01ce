SELECT cell, doc_id, lat, lon, units, source, fetched_at, payload
FROM weather_raw
WHERE cell IN (SELECT cell FROM aircraft_states)
QUALIFY row_number() OVER (PARTITION BY cell ORDER BY fetched_at DESC NULLS LAST, doc_id DESC) = 1
