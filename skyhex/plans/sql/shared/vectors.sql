-- Every element of the tile snapshots' lists, typed.
WITH listed AS (
    SELECT snapshot_id, fetched_at,
           to_timestamp(CASE WHEN epoch_s BETWEEN 0 AND 253402300799 THEN epoch_s END) AS ts,
           CAST(generate_subscripts(states, 1) - 1 AS INTEGER) AS pos, unnest(states) AS slots
    FROM tile_snapshots
), numeric AS (
    SELECT *, list_transform(slots, lambda x: CASE
               WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END) AS numbers
    FROM listed
)
SELECT snapshot_id, pos, fetched_at, slots, ts, slots[1] AS icao24, slots[2] AS callsign,
       numbers[7] AS lat, numbers[6] AS lon,
       CASE slots[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
       numbers[10] AS velocity, numbers[11] AS heading, numbers[12] AS vert_rate,
       numbers[14] AS geo_altitude, numbers[8] AS baro_altitude
FROM numeric
