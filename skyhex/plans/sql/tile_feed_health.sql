WITH timed AS (
    SELECT *, coalesce(len(states), 0) AS n FROM tile_snapshots
    WHERE epoch_s BETWEEN 0 AND 253402300799
), gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY tile_id ORDER BY epoch_s) AS gap
    FROM (SELECT DISTINCT tile_id, epoch_s FROM timed)
)
SELECT tile_id, to_timestamp(epoch_s // 3600 * 3600) AS hour_start, count(*) AS n_snapshots,
       count(*) - count(DISTINCT epoch_s) AS n_repeats, count(*) FILTER (n = 0) AS n_empty,
       CAST(sum(n) AS BIGINT) AS n_vectors,
       count(*) FILTER (epoch_us(fetched_at) > (epoch_s + 1200) * 1000000) AS n_late,
       max(gap) AS max_gap_s
FROM timed JOIN gaps USING (tile_id, epoch_s)
GROUP BY ALL
