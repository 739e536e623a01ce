SELECT condition, label, summary, count(*) AS n_obs FROM history_fields GROUP BY ALL
