WITH budget AS (
    SELECT greatest(0, 900 - count(*)) AS remaining
    FROM weather_raw
    WHERE CAST(fetched_at AS DATE) = DATE '2025-03-12'
)
SELECT *, place <= remaining AS fits_today, place <= least(500, remaining) AS this_run
FROM stale_queue, budget
