WITH counted AS (
    SELECT * FROM hit_fields
    QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY hit_id DESC) = 1
), breaks AS (
    SELECT *, label <> lag(label) OVER along OR ts > lag(ts) OVER along + INTERVAL 15 MINUTE AS new
    FROM counted
    WINDOW along AS (PARTITION BY icao24 ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (new) OVER (PARTITION BY icao24 ORDER BY ts) AS episode FROM breaks
)
SELECT icao24, min(ts) AS start_ts, max(ts) AS end_ts, label, count(*) AS n_hits,
       count(DISTINCT cell) AS n_cells, min(temp_k) AS min_temp_k, max(wind_ms) AS max_wind
FROM numbered
GROUP BY icao24, episode, label
