-- The fields of every text that is a well-formed JSON object.
WITH texts AS (
    SELECT weather AS body FROM weather_history
    UNION SELECT weather FROM weather_current
    UNION SELECT weather FROM flight_hits
    UNION SELECT payload FROM weather_raw
    UNION SELECT body FROM weather_responses
), extracted AS (
    SELECT body,
           json_extract(doc, '$.weather[0].main') AS main,
           list_transform(
               json_extract(doc, ['$.main.temp', '$.main.pressure', '$.main.humidity',
                                  '$.visibility', '$.wind.speed', '$.wind.deg', '$.clouds.all']),
               lambda x: CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                               AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
           ) AS numbers
    FROM (SELECT body, CASE WHEN json_valid(body) THEN body END AS doc FROM texts)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT body,
       CASE WHEN json_type(main) = 'VARCHAR' THEN nullif(main ->> '$', '') END AS condition,
       CASE WHEN json_type(main) NOT IN ('ARRAY', 'OBJECT') THEN main ->> '$' END AS summary,
       condition IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm') AS wet,
       numbers[1] AS temp_k, numbers[2] AS pressure, numbers[3] AS humidity,
       numbers[4] AS visibility, numbers[5] AS wind_ms, numbers[6] AS wind_deg,
       numbers[7] AS clouds
FROM extracted
