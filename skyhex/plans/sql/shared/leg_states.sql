-- Each distinct state with the number of its aircraft's leg.
SELECT *, count(*) FILTER (silence > 15 * 60e6) OVER (PARTITION BY icao24 ORDER BY ts) AS leg
FROM (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY icao24 ORDER BY ts) AS silence
    FROM distinct_states
)
