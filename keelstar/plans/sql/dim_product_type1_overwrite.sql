-- uses: clean_product_sightings, dim_product
SELECT product_key, l.product_subcategory_key, l.product_sku, l.product_name, l.model_name, l.product_description,
       l.product_color, l.product_size, l.product_style, v.product_cost, v.product_price,
       scd_start_date, scd_end_date, scd_is_current, v.scd_version
FROM dim_product v
JOIN (FROM clean_product_sightings QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_key)) l USING (product_key)
