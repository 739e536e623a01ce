WITH newest AS (
    SELECT * FROM weather_raw
    WHERE fetched_at IS NOT NULL AND payload IN (SELECT body FROM payloads)
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT c.cell, coalesce(fetched_at, last_updated) AS last_updated,
       coalesce(payload, weather) AS weather, doc_id
FROM weather_current c
LEFT JOIN newest r ON r.cell = c.cell AND coalesce(c.last_updated, '-infinity') < r.fetched_at
