SELECT icao24, ts, history_id,
       round(wind_ms * cos(radians(wind_deg - heading)), 3) AS headwind,
       round(wind_ms * sin(radians(wind_deg - heading)), 3) AS crosswind
FROM matched_states
WHERE NOT on_ground AND isfinite(heading) AND wind_ms IS NOT NULL AND wind_deg IS NOT NULL
