WITH traffic AS (
    SELECT cell, date_trunc('hour', ts) AS hour_start, count(*) AS n_states,
           count(DISTINCT icao24) AS n_aircraft, count(*) FILTER (on_ground) AS n_on_ground
    FROM distinct_states
    WHERE cell IS NOT NULL
    GROUP BY ALL
), fetches AS (
    SELECT cell, date_trunc('hour', fetched_at) AS hour_start,
           count(DISTINCT fetched_at) AS n_fetches
    FROM weather_history
    GROUP BY ALL
)
SELECT cell, hour_start, coalesce(n_states, 0) AS n_states, coalesce(n_aircraft, 0) AS n_aircraft,
       coalesce(n_on_ground, 0) AS n_on_ground, coalesce(n_fetches, 0) AS n_fetches
FROM traffic FULL JOIN fetches USING (cell, hour_start)
