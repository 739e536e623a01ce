SELECT snapshot_id, tile_id, fetched_at, epoch_s,
       CAST(coalesce(len(states), 0) AS INTEGER) AS n_vectors
FROM tile_snapshots
WHERE fetched_at IS NULL OR fetched_at >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 7 DAY
