-- Each distinct state with the observation nearest in time in its cell.
SELECT s.*, h.* EXCLUDE (cell, fetched_at, weather), h.fetched_at AS weather_ts
FROM distinct_states s
JOIN history_fields h
  ON h.cell = s.cell AND abs(epoch_us(h.fetched_at) - epoch_us(s.ts)) <= 15 * 60e6
QUALIFY row_number() OVER (
    PARTITION BY s.icao24, s.ts
    ORDER BY abs(epoch_us(h.fetched_at) - epoch_us(s.ts)), h.fetched_at,
             CASE WHEN h.fetched_at <= s.ts THEN -h.history_id ELSE h.history_id END
) = 1
