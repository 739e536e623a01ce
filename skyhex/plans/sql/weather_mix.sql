WITH counts AS (
    SELECT label, count(*) AS n_hits, CAST(sum(count(*)) OVER () AS BIGINT) AS total_hits
    FROM hit_fields
    WHERE ts >= TIMESTAMPTZ '2025-03-12 00:10:00+00' - INTERVAL 60 MINUTE
    GROUP BY label
)
SELECT *, round(1000 * n_hits / total_hits) / 10 AS pct FROM counts
