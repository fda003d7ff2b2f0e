-- uses: customer_sightings
FROM customer_sightings QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_key)
