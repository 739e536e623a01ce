WITH loaded AS (
    SELECT icao24, ts, cell
    FROM vector_states ANTI JOIN aircraft_states USING (icao24, ts)
    WHERE icao24 IS NOT NULL AND ts >= TIMESTAMPTZ '2025-03-11 23:50:00+00'
    QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_id, pos) = 1
), flown AS (
    SELECT cell FROM aircraft_states WHERE ts >= TIMESTAMPTZ '2025-03-11 23:50:00+00'
    UNION SELECT cell FROM loaded
    EXCEPT SELECT cell FROM weather_current WHERE last_updated >= TIMESTAMPTZ '2025-03-11 23:25:00+00'
), observed AS (
    SELECT history_id, cell, fetched_at, label, false AS new_weather FROM history_fields
    UNION ALL
    SELECT 9223372036854775807, cell, TIMESTAMPTZ '2025-03-12 00:10:00+00',
           coalesce(condition, 'Unknown'), true
    FROM flown JOIN successful_answers USING (cell) JOIN payloads USING (body)
), traffic AS (
    SELECT icao24, ts, cell, false AS new_state FROM distinct_states
    UNION ALL SELECT *, true FROM loaded
), matched AS (
    SELECT s.*, label, new_weather
    FROM traffic s
    JOIN observed h ON h.cell = s.cell AND abs(epoch_us(fetched_at) - epoch_us(ts)) <= 15 * 60e6
    QUALIFY row_number() OVER (
        PARTITION BY icao24, ts
        ORDER BY abs(epoch_us(fetched_at) - epoch_us(ts)), fetched_at,
                 CASE WHEN fetched_at <= ts THEN -history_id ELSE history_id END
    ) = 1
), afterwards AS (
    SELECT ts, label, true AS appended, new_state, new_weather
    FROM matched ANTI JOIN flight_hits USING (icao24, ts, cell)
    UNION ALL SELECT ts, label, false, false, false FROM hit_fields
)
SELECT label, count(*) AS n_hits, CAST(sum(count(*)) OVER () AS BIGINT) AS total_hits,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct,
       count(*) FILTER (appended) AS n_appended,
       count(*) FILTER (new_state) AS n_new_states,
       count(*) FILTER (new_weather) AS n_new_weather
FROM afterwards
WHERE ts >= TIMESTAMPTZ '2025-03-11 23:10:00+00'
GROUP BY label
