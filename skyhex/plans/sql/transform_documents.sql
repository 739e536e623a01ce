SELECT * FROM (
    SELECT doc_id, id,
           nfc_normalize(regexp_replace(name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
               AS name,
           state, country, coord.lat, coord.lon
    FROM city_docs
)
WHERE name <> ''
