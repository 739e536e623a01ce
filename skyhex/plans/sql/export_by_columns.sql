SELECT doc_id, id, name, state, country, coord.lat AS lat, coord.lon AS lon FROM city_docs
