SELECT cell, body
FROM (
    SELECT * FROM weather_responses
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY response_id DESC) = 1
)
WHERE status = 200 AND body IN (SELECT body FROM payloads)
