-- uses: product_sightings
FROM product_sightings QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_key)
