SELECT cell, last_updated, CAST(place AS INTEGER) AS place FROM stale_queue WHERE place <= 500
