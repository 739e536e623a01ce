WITH firsts AS (
    SELECT icao24, ts, cell FROM vector_states
    WHERE icao24 IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_id, pos) = 1
), matched AS (
    SELECT s.icao24, s.ts, h.label
    FROM firsts s
    JOIN history_fields h
      ON h.cell = s.cell AND abs(epoch_us(h.fetched_at) - epoch_us(s.ts)) <= 15 * 60e6
    QUALIFY row_number() OVER (
        PARTITION BY s.icao24, s.ts
        ORDER BY abs(epoch_us(h.fetched_at) - epoch_us(s.ts)), h.fetched_at,
                 CASE WHEN h.fetched_at <= s.ts THEN -h.history_id ELSE h.history_id END
    ) = 1
), counts AS (
    SELECT date_trunc('hour', ts) AS hour_start, label, count(*) AS n_hits,
           count(DISTINCT icao24) AS n_aircraft
    FROM matched
    GROUP BY ALL
)
SELECT *, n_hits / sum(n_hits) OVER (PARTITION BY hour_start) AS share FROM counts
