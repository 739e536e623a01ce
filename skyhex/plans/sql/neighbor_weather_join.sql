WITH offers AS (
    SELECT cell AS served, * FROM history_fields
    UNION ALL
    SELECT neighbour, h.* FROM history_fields h JOIN neighbours USING (cell)
)
SELECT s.icao24, s.ts, s.cell, h.history_id, h.cell AS weather_cell, h.cell <> s.cell AS borrowed,
       h.label
FROM distinct_states s
JOIN offers h ON h.served = s.cell AND abs(epoch_us(h.fetched_at) - epoch_us(s.ts)) <= 15 * 60e6
WHERE h.weather IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.icao24, s.ts
    ORDER BY h.cell <> s.cell, abs(epoch_us(h.fetched_at) - epoch_us(s.ts)), h.fetched_at,
             CASE WHEN h.fetched_at <= s.ts THEN -h.history_id ELSE h.history_id END
) = 1
