-- One row per product and extract, with the number of the version that it belongs to.
SELECT *, (sum(opens::INT) OVER (PARTITION BY product_key ORDER BY loaded_at))::SMALLINT AS scd_version
FROM (
    SELECT *, (product_cost, product_price) IS DISTINCT FROM
              lag((product_cost, product_price)) OVER (PARTITION BY product_key ORDER BY loaded_at) AS opens
    FROM (
        FROM product_extracts
        QUALIFY row_number() OVER (
            PARTITION BY product_key, loaded_at
            ORDER BY product_subcategory_key, product_sku, product_name, model_name, product_description,
                     product_color NULLS FIRST, product_size, product_style, product_cost, product_price, batch_id) = 1))
