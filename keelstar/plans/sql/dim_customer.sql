-- uses: clean_customer_sightings
SELECT rank() OVER (ORDER BY customer_key, scd_version) AS customer_sk, * EXCLUDE (loaded_at, batch_id, opens, scd_version),
       loaded_at::DATE AS scd_start_date,
       lead(loaded_at::DATE) OVER (PARTITION BY customer_key ORDER BY scd_version) AS scd_end_date,
       scd_end_date IS NULL AS scd_is_current, scd_version
FROM clean_customer_sightings WHERE opens
