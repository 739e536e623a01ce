WITH documents AS (
    SELECT * FROM city_objects
    QUALIFY doc_id IS NULL OR row_number() OVER (PARTITION BY doc_id ORDER BY file_id, pos) = 1
), changes AS (
    SELECT id AS city_id, lat, lon FROM documents
    WHERE country = 'US' AND id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_id DESC) = 1
), cities AS (
    SELECT coalesce(g.cell, c.cell) AS cell, g.cell AS valid_cell
    FROM cities_us c FULL JOIN changes n USING (city_id)
    LEFT JOIN grid g ON g.lat = coalesce(n.lat, c.lat) AND g.lon = coalesce(n.lon, c.lon)
), seeded AS (
    SELECT cell, last_updated
    FROM weather_current
    FULL JOIN (SELECT DISTINCT valid_cell AS cell FROM cities) USING (cell)
    WHERE cell IS NOT NULL
), asked AS (
    SELECT cell FROM seeded
    WHERE last_updated IS NULL
       OR last_updated < TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 30 MINUTE
    ORDER BY last_updated NULLS FIRST, cell
    LIMIT 500
), raw AS (
    SELECT doc_id, cell, fetched_at, payload FROM weather_raw
    UNION ALL
    SELECT NULL, cell, TIMESTAMPTZ '2025-03-12 00:10:00+00', body
    FROM asked JOIN successful_answers USING (cell)
), updates AS (
    SELECT cell, coalesce(fetched_at, TIMESTAMPTZ '2025-03-12 00:10:00+00') AS synced_at
    FROM raw LEFT JOIN payloads p ON p.body = payload
    QUALIFY p.body IS NOT NULL AND row_number() OVER (
        PARTITION BY cell ORDER BY fetched_at DESC NULLS LAST, doc_id DESC NULLS FIRST
    ) = 1
), synced AS (
    SELECT cell, coalesce(synced_at, last_updated) AS last_updated
    FROM seeded LEFT JOIN updates USING (cell)
), new_states AS (
    SELECT cell, ts FROM vector_states ANTI JOIN aircraft_states USING (icao24, ts)
    WHERE icao24 IS NOT NULL AND ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 20 MINUTE
    QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_id, pos) = 1
), latest AS (
    SELECT snapshot_id FROM region_snapshots
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY ts DESC, snapshot_id DESC) = 1
), new_hits AS (
    SELECT DISTINCT icao24, ts, cell
    FROM state_objects
    JOIN latest USING (snapshot_id) JOIN grid USING (lat, lon) JOIN synced USING (cell)
    WHERE icao24 IS NOT NULL
      AND last_updated >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 60 MINUTE
), contents AS (
    SELECT 'city_docs' AS table_name, NULL AS cell, NULL AS moment FROM documents
    UNION ALL SELECT 'cities_us', cell, NULL FROM cities
    UNION ALL SELECT 'weather_raw', cell, fetched_at FROM raw
    WHERE fetched_at IS NULL
       OR fetched_at >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 30 DAY
    UNION ALL SELECT 'weather_current', cell, last_updated FROM synced
    UNION ALL SELECT 'aircraft_states', cell, ts FROM aircraft_states
    UNION ALL SELECT 'aircraft_states', cell, ts FROM new_states
    UNION ALL SELECT 'flight_hits', cell, ts
    FROM flight_hits ANTI JOIN new_hits USING (icao24, ts, cell)
    UNION ALL SELECT 'flight_hits', cell, ts FROM new_hits
)
SELECT t.table_name, count(c.table_name) AS n_rows,
       CASE WHEN t.table_name <> 'city_docs' THEN count(DISTINCT cell) END AS n_cells,
       CASE WHEN t.table_name NOT IN ('city_docs', 'cities_us')
            THEN count(*) FILTER (moment >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 1 HOUR)
       END AS n_last_hour
FROM unnest(['city_docs', 'cities_us', 'weather_raw', 'weather_current', 'aircraft_states',
             'flight_hits']) t(table_name)
LEFT JOIN contents c ON c.table_name = t.table_name
GROUP BY t.table_name
