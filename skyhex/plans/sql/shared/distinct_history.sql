SELECT * FROM history_fields
QUALIFY row_number() OVER (PARTITION BY cell, fetched_at ORDER BY history_id DESC) = 1
