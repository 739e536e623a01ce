WITH nearest AS (
    SELECT f.hit_id, h.history_id, h.fetched_at, h.label,
           abs(epoch_us(h.fetched_at) - epoch_us(f.ts)) AS gap
    FROM flight_hits f JOIN history_fields h ON h.cell = f.cell AND h.weather IS NOT NULL
    WHERE gap <= 15 * 60e6
    QUALIFY row_number() OVER (
        PARTITION BY f.hit_id
        ORDER BY gap, h.fetched_at,
                 CASE WHEN h.fetched_at <= f.ts THEN -h.history_id ELSE h.history_id END
    ) = 1
), repairs AS (
    SELECT n.* FROM nearest n JOIN flight_hits f USING (hit_id)
    WHERE f.weather IS NULL OR f.weather_ts IS NULL
       OR n.gap < abs(epoch_us(f.weather_ts) - epoch_us(f.ts))
)
SELECT hit_id, r.history_id, coalesce(r.fetched_at, f.weather_ts) AS weather_ts,
       coalesce(r.label, f.label) AS label
FROM hit_fields f LEFT JOIN repairs r USING (hit_id)
