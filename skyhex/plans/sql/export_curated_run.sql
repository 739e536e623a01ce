WITH exported AS (
    SELECT 'weather_current' AS table_name, cell, last_updated AS moment, weather
    FROM weather_current
    UNION ALL
    SELECT 'weather_history', cell, fetched_at, weather FROM weather_history
    WHERE fetched_at > TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 1 DAY
    UNION ALL
    SELECT 'flight_hits', cell, ts, weather FROM flight_hits
)
SELECT t.table_name, '20250312_001000' AS run_id, count(e.table_name) AS n_rows,
       count(DISTINCT cell) AS n_cells, min(moment) AS oldest, max(moment) AS newest,
       CAST(coalesce(sum(length(weather)), 0) AS BIGINT) AS weather_chars
FROM unnest(['weather_current', 'weather_history', 'flight_hits']) t(table_name)
LEFT JOIN exported e ON e.table_name = t.table_name
GROUP BY t.table_name
