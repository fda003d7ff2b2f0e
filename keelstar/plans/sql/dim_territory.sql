SELECT rank() OVER (ORDER BY territory_key) AS territory_sk, * EXCLUDE (loaded_at, batch_id)
FROM territories LEFT JOIN territory_coordinates USING (territory_key)
