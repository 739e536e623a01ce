WITH calls AS (
    SELECT *, CAST(fetched_at AS DATE) AS dt,
           row_number() OVER (PARTITION BY CAST(fetched_at AS DATE) ORDER BY fetched_at) AS place,
           lag(fetched_at) OVER (PARTITION BY cell ORDER BY fetched_at, doc_id) AS previous
    FROM weather_raw
    WHERE fetched_at IS NOT NULL
)
SELECT dt, count(*) AS n_calls, count(DISTINCT cell) AS n_cells,
       greatest(count(*) - 900, 0) AS over_budget,
       max(fetched_at) FILTER (place = 900) AS exhausted_at,
       count(cell) FILTER (fetched_at <= previous + INTERVAL 30 MINUTE) AS n_wasted
FROM calls
GROUP BY dt
