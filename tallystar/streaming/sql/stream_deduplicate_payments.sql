SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded_at FROM stg_payments GROUP BY ALL
