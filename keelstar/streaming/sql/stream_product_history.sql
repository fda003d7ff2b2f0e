-- uses: product_sightings
SELECT product_key, scd_version, product_cost, product_price, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY product_key ORDER BY loaded_at) AS valid_to
FROM product_sightings WHERE opens
