WITH inhabited AS (
    SELECT g.cell, count(*) AS n FROM cities_us JOIN grid g USING (lat, lon) GROUP BY g.cell
)
SELECT coalesce(w.cell, i.cell) AS cell, last_updated, weather IS NOT NULL AS has_weather,
       w.cell IS NULL AS added, coalesce(n, 0) AS n_cities
FROM weather_current w FULL JOIN inhabited i ON i.cell = w.cell
