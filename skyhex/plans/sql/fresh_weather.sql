SELECT cell, last_updated AS weather_ts, label, temp_k FROM fresh_current
