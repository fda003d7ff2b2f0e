SELECT DISTINCT * EXCLUDE (loaded_at, batch_id) FROM staged_sales
