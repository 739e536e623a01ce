WITH latest AS (
    SELECT * FROM weather_raw
    QUALIFY row_number() OVER (
        PARTITION BY cell ORDER BY fetched_at DESC NULLS LAST, doc_id DESC
    ) = 1
), updates AS (
    SELECT cell, coalesce(fetched_at, TIMESTAMPTZ '2025-03-12 00:10:00+00') AS fetched_at, payload
    FROM latest
    WHERE payload IN (SELECT body FROM payloads)
)
SELECT cell, coalesce(fetched_at, last_updated) AS last_updated,
       coalesce(payload, weather) AS weather, payload IS NOT NULL AS synced
FROM weather_current LEFT JOIN updates USING (cell)
