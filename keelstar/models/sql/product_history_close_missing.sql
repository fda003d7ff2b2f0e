-- uses: product_sightings
WITH timeline AS (
    SELECT product_key, loaded_at, product_cost, product_price
    FROM (SELECT product_key, unnest((SELECT list(DISTINCT loaded_at) FROM product_extracts)) AS loaded_at
          FROM (SELECT DISTINCT product_key FROM product_extracts))
    LEFT JOIN product_sightings USING (product_key, loaded_at)
    QUALIFY (product_cost, product_price) IS DISTINCT FROM
            lag((product_cost, product_price)) OVER (PARTITION BY product_key ORDER BY loaded_at))
SELECT product_key, (count(product_price) OVER w)::SMALLINT AS scd_version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(if(product_price IS NULL, 'missing', 'changed')) OVER w AS end_reason,
       product_cost, product_price
FROM timeline
WINDOW w AS (PARTITION BY product_key ORDER BY loaded_at)
QUALIFY product_price IS NOT NULL
