SELECT coalesce(m.label, '(none)') AS nearest_label, coalesce(w.label, '(none)') AS current_label,
       count(*) AS n_states
FROM distinct_states s
LEFT JOIN matched_states m ON m.icao24 = s.icao24 AND m.ts = s.ts
LEFT JOIN fresh_current w ON w.cell = s.cell
WHERE s.cell IS NOT NULL AND s.ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 1 HOUR
GROUP BY ALL
