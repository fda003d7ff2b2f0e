-- uses: export_rows
SELECT load_type, file_id, line_no, field['ProductKey']::BIGINT AS product_key,
       field['ProductSubcategoryKey']::BIGINT AS product_subcategory_key, field['ProductSKU'] AS product_sku,
       field['ProductName'] AS product_name, field['ModelName'] AS model_name,
       field['ProductDescription'] AS product_description, field['ProductColor'] AS product_color,
       field['ProductSize'] AS product_size, field['ProductStyle'] AS product_style,
       field['ProductCost']::DECIMAL(10, 4) AS product_cost, field['ProductPrice']::DECIMAL(10, 2) AS product_price,
       loaded_at, batch_id
FROM export_rows WHERE target_table = 'dim_product' AND is_valid
