SELECT state_id, s.cell AS stored_cell, g.cell
FROM aircraft_states s LEFT JOIN grid g USING (lat, lon)
