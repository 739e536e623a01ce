SELECT g.cell, count(*) AS n_cities FROM cities_us JOIN grid g USING (lat, lon) GROUP BY g.cell
