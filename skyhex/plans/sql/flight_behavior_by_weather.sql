SELECT label,
       CASE WHEN baro_altitude < 3000 THEN 'low'
            WHEN baro_altitude < 7500 THEN 'middle' ELSE 'high' END AS band,
       count(*) AS n_states, count(DISTINCT icao24) AS n_aircraft,
       avg(velocity) FILTER (isfinite(velocity)) AS mean_velocity,
       sqrt(avg(vert_rate * vert_rate) FILTER (isfinite(vert_rate))) AS rms_vert_rate
FROM matched_states
WHERE NOT on_ground AND isfinite(baro_altitude)
GROUP BY ALL
