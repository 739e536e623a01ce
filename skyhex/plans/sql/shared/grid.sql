-- The cell of every valid position that occurs anywhere.
WITH positions AS (
    SELECT lat, lon FROM cities_us
    UNION SELECT lat, lon FROM city_objects
    UNION SELECT lat, lon FROM aircraft_states
    UNION SELECT lat, lon FROM vectors
    UNION SELECT lat, lon FROM state_objects
), projected AS (
    SELECT lat, lon,
           6371.0088e0 * radians(lon) * cos(radians(37)) / (sqrt(3) * 3.7245e0) AS u,
           6371.0088e0 * sin(radians(lat)) / cos(radians(37)) / (3 * 3.7245e0) AS v,
           floor(u + 0.5) AS au, floor(v + 0.5) AS av, floor(u) + 0.5 AS bu, floor(v) + 0.5 AS bv,
           pow(u - au, 2) + 3 * pow(v - av, 2) <= pow(u - bu, 2) + 3 * pow(v - bv, 2) AS takes_a
    FROM positions
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT lat, lon,
       'hx6:' || CAST(2 * if(takes_a, au, bu) AS BIGINT)
       || ':' || CAST(2 * if(takes_a, av, bv) AS BIGINT) AS cell
FROM projected
