WITH keys AS (
    SELECT 'city_docs' AS table_name, id IS NULL AS incomplete, NULL AS parent, count(*) AS n
    FROM city_docs GROUP BY id
    UNION ALL
    SELECT 'aircraft_states', icao24 IS NULL OR ts IS NULL, NULL, count(*)
    FROM aircraft_states GROUP BY icao24, ts
    UNION ALL
    SELECT 'weather_raw', cell IS NULL OR fetched_at IS NULL, cell, count(*)
    FROM weather_raw GROUP BY cell, fetched_at
    UNION ALL
    SELECT 'weather_history', cell IS NULL OR fetched_at IS NULL, cell, count(*)
    FROM weather_history GROUP BY cell, fetched_at
    UNION ALL
    SELECT 'flight_hits', icao24 IS NULL OR ts IS NULL OR cell IS NULL, NULL, count(*)
    FROM flight_hits GROUP BY icao24, ts, cell
), rules AS (
    SELECT table_name, rule_name
    FROM unnest(['city_docs', 'aircraft_states', 'weather_raw', 'weather_history', 'flight_hits'])
             t(table_name),
         unnest(['null_key', 'repeated_key', 'orphan']) r(rule_name)
    WHERE rule_name <> 'orphan' OR table_name LIKE 'weather%'
)
SELECT table_name, rule_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(sum(CASE
           WHEN rule_name = 'null_key' AND incomplete THEN n
           WHEN rule_name = 'repeated_key' AND NOT incomplete THEN n - 1
           WHEN rule_name = 'orphan' AND parent IS NOT NULL AND c.cell IS NULL THEN n
           ELSE 0
       END) AS BIGINT) AS n_violations
FROM rules LEFT JOIN keys USING (table_name) LEFT JOIN weather_current c ON c.cell = parent
GROUP BY table_name, rule_name
