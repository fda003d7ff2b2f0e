-- uses: nightly_sightings
SELECT dimension_name, natural_key,
       row_number() OVER (PARTITION BY dimension_name ORDER BY natural_key, loaded_at) AS surrogate_key, amount,
       loaded_at::DATE AS scd_start_date, (lead(loaded_at) OVER w)::DATE AS scd_end_date,
       scd_end_date IS NULL AS scd_is_current, (row_number() OVER w)::SMALLINT AS scd_version
FROM nightly_sightings WHERE opens
WINDOW w AS (PARTITION BY dimension_name, natural_key ORDER BY loaded_at)
