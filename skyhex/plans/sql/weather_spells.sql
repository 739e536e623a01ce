WITH changes AS (
    SELECT *, label IS DISTINCT FROM lag(label) OVER (PARTITION BY cell ORDER BY fetched_at) AS new
    FROM distinct_history
), numbered AS (
    SELECT *, count(*) FILTER (new) OVER (PARTITION BY cell ORDER BY fetched_at) AS spell
    FROM changes
), spells AS (
    SELECT cell, spell, label, min(fetched_at) AS valid_from, count(*) AS n_obs
    FROM numbered
    GROUP BY ALL
)
SELECT cell, valid_from, lead(valid_from) OVER along AS valid_to, label,
       lag(label) OVER along AS previous_label, n_obs
FROM spells
WINDOW along AS (PARTITION BY cell ORDER BY spell)
