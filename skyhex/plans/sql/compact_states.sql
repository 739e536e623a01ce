WITH variants AS (
    SELECT * EXCLUDE (state_id), count(*) AS n FROM aircraft_states GROUP BY ALL
), repeats AS (
    SELECT icao24, ts, CAST(sum(n) AS BIGINT) AS n_rows, count(*) > 1 AS conflicting
    FROM variants
    GROUP BY ALL
)
SELECT icao24, ts, state_id, callsign, cell, velocity, n_rows, conflicting
FROM distinct_states JOIN repeats USING (icao24, ts)
