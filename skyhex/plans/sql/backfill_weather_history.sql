WITH screened AS (
    SELECT doc_id, cell, fetched_at,
           CASE WHEN cell IS NULL OR fetched_at IS NULL THEN 'incomplete'
                WHEN p.body IS NULL THEN 'bad_payload'
                WHEN units <> 'standard' THEN 'other_units'
                WHEN cell NOT IN (SELECT cell FROM weather_current) THEN 'orphan'
                WHEN EXISTS (
                    SELECT 1 FROM weather_history h
                    WHERE h.cell = r.cell AND h.fetched_at = r.fetched_at
                ) THEN 'present' END AS obstacle
    FROM weather_raw r LEFT JOIN payloads p ON p.body = r.payload
)
SELECT doc_id, cell, fetched_at,
       CASE WHEN obstacle IS NOT NULL THEN obstacle
            WHEN doc_id < max(doc_id) OVER (PARTITION BY cell, fetched_at, obstacle)
                THEN 'superseded'
            ELSE 'appended' END AS verdict
FROM screened
