WITH firsts AS (
    SELECT * FROM hit_fields
    QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY hit_id) = 1
), followed AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER along + INTERVAL 15 MINUTE
                   THEN lag(label) OVER along END AS previous_label
    FROM firsts
    WHERE condition IS NOT NULL
    WINDOW along AS (PARTITION BY icao24 ORDER BY ts)
)
SELECT icao24, ts, cell, label, previous_label
FROM followed
WHERE wet AND coalesce(previous_label, '') NOT IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm')
