WITH flown AS (
    SELECT * FROM flight_hits
    WHERE icao24 IN (SELECT icao24 FROM flight_hits GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3)
), found AS (
    SELECT 'hits_by_aircraft' AS lookup_name, hit_id AS row_id, ts, cell,
           (SELECT count(*) FROM flight_hits) AS table_rows
    FROM flown
    UNION ALL
    SELECT 'hits_by_cell', hit_id, ts, cell, (SELECT count(*) FROM flight_hits)
    FROM flight_hits WHERE cell IN (SELECT cell FROM flown)
    UNION ALL
    SELECT 'history_by_cell', history_id, fetched_at, cell, (SELECT count(*) FROM weather_history)
    FROM weather_history WHERE cell IN (SELECT cell FROM flown)
    UNION ALL
    SELECT 'states_in_box', state_id, ts, cell, (SELECT count(*) FROM aircraft_states)
    FROM aircraft_states WHERE lat BETWEEN 37.7 AND 41 AND lon BETWEEN -97 AND -92
    UNION ALL
    SELECT 'cities_in_box', doc_id, NULL, NULL, (SELECT count(*) FROM city_docs)
    FROM city_docs WHERE coord.lat BETWEEN 37.7 AND 41 AND coord.lon BETWEEN -97 AND -92
    UNION ALL
    SELECT 'snapshots_by_time', snapshot_id, fetched_at, NULL, (SELECT count(*) FROM tile_snapshots)
    FROM tile_snapshots WHERE epoch_s BETWEEN 1741737000 AND 253402300799
)
SELECT lookup_name, row_id, count(*) AS n_copies, ts, cell, table_rows FROM found GROUP BY ALL
