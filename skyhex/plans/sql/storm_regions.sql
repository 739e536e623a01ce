WITH RECURSIVE wet_cells AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, cell
    FROM history_fields
    QUALIFY wet AND row_number() OVER (
        PARTITION BY date_trunc('hour', fetched_at), cell ORDER BY fetched_at DESC, history_id DESC
    ) = 1
), reachable AS (
    SELECT hour_start, cell, cell AS origin FROM wet_cells
    UNION
    SELECT w.hour_start, w.cell, r.origin
    FROM reachable r
    JOIN neighbours n USING (cell)
    JOIN wet_cells w ON w.cell = n.neighbour AND w.hour_start = r.hour_start
), members AS (
    SELECT hour_start, cell, min(origin) AS region_id, count(*) AS region_cells
    FROM reachable
    GROUP BY ALL
), crossed AS (
    SELECT m.hour_start, m.region_id, count(DISTINCT s.icao24) AS region_aircraft
    FROM members m
    LEFT JOIN aircraft_states s ON s.cell = m.cell AND date_trunc('hour', s.ts) = m.hour_start
    GROUP BY ALL
)
SELECT * FROM members JOIN crossed USING (hour_start, region_id)
