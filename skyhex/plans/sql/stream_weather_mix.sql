WITH counts AS (
    SELECT to_timestamp((floor(epoch(ts) / 900) - back) * 900) AS window_start, label,
           count(*) AS n_hits
    FROM hit_fields, range(4) quarters(back)
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, label, n_hits,
       n_hits / sum(n_hits) OVER (PARTITION BY window_start) AS share
FROM counts
