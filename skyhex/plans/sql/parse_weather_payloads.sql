SELECT doc_id, cell, fetched_at, p.body IS NOT NULL AS parsed,
       coalesce(condition, 'Unknown') AS label,
       CASE coalesce(units, 'standard') WHEN 'standard' THEN p.temp_k
            WHEN 'metric' THEN p.temp_k + 273.15
            WHEN 'imperial' THEN (p.temp_k + 459.67) / 1.8 END AS temp_k,
       pressure, humidity, visibility,
       CASE WHEN units IS NULL OR units IN ('standard', 'metric') THEN p.wind_ms
            WHEN units = 'imperial' THEN p.wind_ms * 0.44704 END AS wind_ms,
       wind_deg, clouds
FROM weather_raw r LEFT JOIN payloads p ON p.body = r.payload
