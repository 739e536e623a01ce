SELECT snapshot_id, pos, lat, lon,
       CASE WHEN slots[7] IS NULL OR slots[6] IS NULL THEN 'missing'
            WHEN lat IS NULL OR lon IS NULL THEN 'unreadable'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            ELSE 'valid' END AS verdict,
       cell
FROM vector_states
