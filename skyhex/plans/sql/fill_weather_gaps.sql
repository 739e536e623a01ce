WITH RECURSIVE cells AS (
    SELECT cell FROM weather_current UNION SELECT cell FROM aircraft_states WHERE cell IS NOT NULL
), walks AS (
    SELECT cell, cell AS source_cell, 0 AS n_steps, label
    FROM current_fields
    WHERE weather IS NOT NULL
      AND last_updated >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 30 MINUTE
    UNION
    SELECT n.neighbour, w.source_cell, w.n_steps + 1, w.label
    FROM walks w JOIN neighbours n USING (cell) JOIN cells c ON c.cell = n.neighbour
    WHERE w.n_steps < 10
), shortest AS (
    SELECT * FROM walks
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY n_steps, source_cell) = 1
)
SELECT * FROM cells LEFT JOIN shortest USING (cell)
