SELECT snapshot_id, region_code, ts,
       CAST(row_number() OVER (
           PARTITION BY region_code ORDER BY ts DESC NULLS LAST, snapshot_id DESC
       ) AS INTEGER) AS place,
       CAST(coalesce(len(states), 0) AS INTEGER) AS n_states
FROM region_snapshots
QUALIFY place <= 3
