SELECT doc_id, id AS city_id, name, state, country, coord.lat, coord.lon,
       coord.lat IS NOT NULL AND coord.lon IS NOT NULL AS has_coords
FROM city_docs
WHERE country = 'US'
