SELECT icao24, ts, cell, history_id, weather_ts, label FROM matched_states
