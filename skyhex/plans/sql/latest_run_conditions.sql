SELECT summary AS wx_main, count(*) AS n_cells
FROM current_fields
WHERE summary IS NOT NULL
GROUP BY summary
