WITH counts AS (
    SELECT coalesce(tile_id, '(none)') AS tile_id, CAST(ts AS DATE) AS dt, label,
           count(*) AS n_hits, count(DISTINCT icao24) AS n_aircraft
    FROM hit_fields
    LEFT JOIN tiles ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
    GROUP BY 1, 2, 3
)
SELECT *, n_hits / sum(n_hits) OVER (PARTITION BY tile_id, dt) AS share FROM counts
