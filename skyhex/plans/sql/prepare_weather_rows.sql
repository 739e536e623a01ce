WITH latest AS (
    SELECT * FROM weather_raw
    QUALIFY row_number() OVER (
        PARTITION BY cell ORDER BY fetched_at DESC NULLS LAST, doc_id DESC
    ) = 1
)
SELECT cell, coalesce(fetched_at, TIMESTAMPTZ '2025-03-12 00:10:00+00') AS last_updated,
       payload AS weather, doc_id
FROM latest
WHERE cell IN (SELECT cell FROM weather_current) AND payload IN (SELECT body FROM payloads)
