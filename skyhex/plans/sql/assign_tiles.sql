SELECT state_id, tile_id
FROM aircraft_states
JOIN tiles ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
