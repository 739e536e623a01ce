SELECT icao24, min(ts) AS leg_start, max(ts) AS leg_end, count(*) AS n_states,
       count(*) FILTER (NOT on_ground) AS n_airborne,
       last(cell ORDER BY ts) FILTER (cell IS NOT NULL) AS last_cell
FROM leg_states
GROUP BY icao24, leg
