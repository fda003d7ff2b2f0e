-- uses: product_sightings
SELECT product_key, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY product_key ORDER BY loaded_at) AS valid_to,
       product_name, product_cost, product_price, batch_id
FROM product_sightings WHERE opens
