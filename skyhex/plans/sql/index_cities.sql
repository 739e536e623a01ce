SELECT city_id, g.cell IS NOT NULL AS valid, coalesce(g.cell, c.cell) AS cell,
       coalesce(g.cell, c.cell) IS DISTINCT FROM c.cell AS changed
FROM cities_us c LEFT JOIN grid g USING (lat, lon)
