WITH measured AS (
    SELECT cell, fetched_at, temp_k FROM history_fields
    WHERE temp_k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell, fetched_at ORDER BY history_id DESC) = 1
), sides AS (
    SELECT s.icao24, s.ts, s.cell,
           max(fetched_at) FILTER (fetched_at <= ts) AS before_ts,
           min(fetched_at) FILTER (fetched_at > ts) AS after_ts,
           arg_max(temp_k, fetched_at) FILTER (fetched_at <= ts) AS t0,
           arg_min(temp_k, fetched_at) FILTER (fetched_at > ts) AS t1
    FROM distinct_states s
    JOIN measured m ON m.cell = s.cell AND abs(epoch_us(fetched_at) - epoch_us(ts)) <= 60 * 60e6
    GROUP BY ALL
)
SELECT icao24, ts, cell, before_ts, after_ts,
       coalesce(
           t0 + (t1 - t0) * (epoch_us(ts) - epoch_us(before_ts))
                          / (epoch_us(after_ts) - epoch_us(before_ts)),
           t0, t1
       ) AS temp_k
FROM sides
