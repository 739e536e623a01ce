WITH verdicts AS (
    SELECT 'cities_us' AS table_name, doc_id AS row_id, (SELECT count(*) FROM cities_us) AS stored,
           CASE WHEN id IS NULL THEN 'null_value'
                WHEN id IN (SELECT city_id FROM cities_us)
                  OR doc_id > min(doc_id) OVER (PARTITION BY id) THEN 'repeated_key' END AS verdict
    FROM city_docs WHERE country = 'US'
    UNION ALL
    SELECT 'weather_history', doc_id, (SELECT count(*) FROM weather_history),
           CASE WHEN cell IS NULL OR fetched_at IS NULL THEN 'null_value'
                WHEN cell NOT IN (SELECT cell FROM weather_current) THEN 'orphan' END
    FROM weather_raw
    UNION ALL
    SELECT 'flight_hits', hit_id, 0,
           CASE WHEN icao24 IS NULL OR ts IS NULL THEN 'null_value'
                WHEN cell IS NOT NULL
                 AND hit_id > min(hit_id) OVER (PARTITION BY icao24, ts, cell) THEN 'repeated_key' END
    FROM flight_hits
)
SELECT table_name, row_id, coalesce(verdict, 'accepted') AS verdict,
       stored + count(*) FILTER (verdict IS NULL) OVER (PARTITION BY table_name) AS table_rows
FROM verdicts
