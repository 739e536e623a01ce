SELECT count(g.cell) AS n_indexed, count(*) - count(g.cell) AS n_skipped,
       count(DISTINCT g.cell) AS n_cells
FROM cities_us LEFT JOIN grid g USING (lat, lon)
