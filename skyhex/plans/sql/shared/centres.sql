-- The axes and centre of every well-formed cell id that is stored anywhere.
WITH ids AS (
    SELECT cell FROM weather_current
    UNION SELECT cell FROM weather_history
    UNION SELECT cell FROM aircraft_states
    UNION SELECT cell FROM flight_hits
)
SELECT cell,
       TRY_CAST(split_part(cell, ':', 2) AS INTEGER) AS a,
       TRY_CAST(split_part(cell, ':', 3) AS INTEGER) AS b,
       degrees(asin(greatest(-1, least(1, b / 2 * 3 * 3.7245 * cos(radians(37)) / 6371.0088))))
           AS lat,
       degrees(a / 2 * sqrt(3) * 3.7245 / (6371.0088 * cos(radians(37)))) AS lon
FROM ids
WHERE regexp_full_match(cell, 'hx6:(0|-?[1-9][0-9]{0,4}):(0|-?[1-9][0-9]{0,4})')
