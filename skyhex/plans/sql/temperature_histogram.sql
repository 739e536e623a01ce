WITH temperatures AS (
    SELECT temp_k AS t FROM current_fields WHERE temp_k IS NOT NULL
), span AS (
    SELECT min(t) - if(min(t) = max(t), 0.5, 0) AS lo, max(t) + if(min(t) = max(t), 0.5, 0) AS hi
    FROM temperatures
    HAVING count(*) > 0
), counts AS (
    SELECT least(40, 1 + floor(40 * (t - lo) / (hi - lo))) AS b, count(*) AS n
    FROM temperatures, span
    GROUP BY ALL
)
SELECT CAST(bins.b AS INTEGER) AS bin, lo + (bins.b - 1) * (hi - lo) / 40 AS temp_from,
       lo + bins.b * (hi - lo) / 40 AS temp_to, coalesce(n, 0) AS n_cells
FROM span, range(1, 41) bins(b) LEFT JOIN counts ON counts.b = bins.b
