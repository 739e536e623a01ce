WITH dated AS (
    SELECT *, count(*) OVER (PARTITION BY cell, dt, label) AS n_alike
    FROM (SELECT *, CAST(fetched_at AS DATE) AS dt FROM distinct_history)
)
SELECT cell, dt, count(*) AS n_obs, min(temp_k) AS min_temp_k, avg(temp_k) AS mean_temp_k,
       max(temp_k) AS max_temp_k, max(wind_ms) AS max_wind,
       coalesce(first(label ORDER BY n_alike DESC, label) FILTER (label <> 'Unknown'), 'Unknown')
           AS main_label
FROM dated
GROUP BY cell, dt
