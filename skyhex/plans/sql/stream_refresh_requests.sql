WITH RECURSIVE visits AS (
    SELECT DISTINCT cell, ts FROM aircraft_states WHERE cell IS NOT NULL
), requests AS (
    SELECT cell, min(ts) AS requested_at, 1 AS request_no FROM visits GROUP BY cell
    UNION ALL
    SELECT r.cell, min(v.ts), r.request_no + 1
    FROM requests r JOIN visits v ON v.cell = r.cell AND v.ts > r.requested_at + INTERVAL 45 MINUTE
    GROUP BY r.cell, r.request_no
)
SELECT * FROM requests
