WITH gaps AS (
    SELECT s.icao24, s.ts, s.cell, min(abs(epoch_us(h.fetched_at) - epoch_us(s.ts))) AS gap
    FROM distinct_states s LEFT JOIN weather_history h ON h.cell = s.cell
    GROUP BY ALL
), counts AS (
    SELECT date_trunc('hour', ts) AS hour_start,
           CASE WHEN cell IS NULL THEN 'no_cell'
                WHEN gap IS NULL THEN 'no_weather'
                WHEN gap <= 5 * 60e6 THEN 'within_5'
                WHEN gap <= 15 * 60e6 THEN 'within_15'
                WHEN gap <= 30 * 60e6 THEN 'within_30'
                WHEN gap <= 60 * 60e6 THEN 'within_60'
                ELSE 'beyond_60' END AS outcome,
           count(*) AS n_states
    FROM gaps
    GROUP BY ALL
)
SELECT *, n_states / sum(n_states) OVER (PARTITION BY hour_start) AS share FROM counts
