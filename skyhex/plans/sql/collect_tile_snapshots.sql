SELECT tile_id, CAST(floor(epoch(ts)) AS BIGINT) AS epoch_s,
       TIMESTAMPTZ '2025-03-12 00:10:00+00' AS fetched_at,
       count(*) AS n_states, list(icao24 ORDER BY icao24) AS aircraft
FROM distinct_states
JOIN tiles ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
GROUP BY ALL
