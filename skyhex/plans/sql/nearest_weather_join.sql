SELECT icao24, ts, cell, history_id, weather_ts FROM matched_states
