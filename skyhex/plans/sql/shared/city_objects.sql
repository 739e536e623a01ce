-- Every object in the city files that are well-formed JSON arrays.
WITH arrays AS (
    SELECT file_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS items
    FROM city_files
), objects AS (
    SELECT file_id, pos,
           list_transform(json_extract(item, ['$._id', '$.id']), lambda x: CASE
               WHEN json_type(x) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x AS BIGINT) END) AS ids,
           list_transform(json_extract(item, ['$.name', '$.state', '$.country']), lambda x: CASE
               WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END) AS texts,
           list_transform(json_extract_string(item, ['$.coord.lat', '$.coord.lon']), lambda x: CASE
               WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END) AS degrees
    FROM (
        SELECT file_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
               unnest(items) AS item
        FROM arrays
    )
    WHERE json_type(item) = 'OBJECT'
)
SELECT file_id, pos, coalesce(ids[1], ids[2]) AS doc_id, ids[2] AS id, texts[1] AS name,
       texts[2] AS state, texts[3] AS country, degrees[1] AS lat, degrees[2] AS lon
FROM objects
