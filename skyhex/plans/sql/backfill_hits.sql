SELECT icao24, ts, cell, c.clean AS callsign, history_id, weather_ts, label, temp_k
FROM matched_states m LEFT JOIN callsigns c ON c.reported = m.callsign
