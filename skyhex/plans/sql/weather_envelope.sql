WITH latest AS (
    SELECT * FROM weather_responses
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY response_id DESC) = 1
)
SELECT cell, 'standard' AS units, 'provider_current' AS source,
       TIMESTAMPTZ '2025-03-12 00:10:00+00' AS fetched_at, r.body AS payload,
       CASE WHEN response_id IS NULL THEN 'no_answer'
            WHEN status IS NULL THEN 'timeout'
            WHEN status <> 200 THEN 'http_' || status
            WHEN p.body IS NULL THEN 'bad_payload' END AS failure,
       lat, lon
FROM weather_current
LEFT JOIN latest r USING (cell)
LEFT JOIN centres USING (cell)
LEFT JOIN payloads p ON p.body = r.body
