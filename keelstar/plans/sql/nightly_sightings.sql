-- One row per dimension, key and extract once the valid dimension files are added.
-- uses: exported_customers, exported_products
SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY dimension_name, natural_key ORDER BY loaded_at) AS opens
FROM (
    SELECT 'customer' AS dimension_name, customer_key AS natural_key, loaded_at, annual_income::DECIMAL(12, 2) AS amount,
           NULL::DECIMAL(10, 4) AS cost, [annual_income::VARCHAR, marital_status, home_owner, occupation] AS tracked,
           count(*) OVER (PARTITION BY customer_key, loaded_at) AS copies
    FROM (FROM customer_extracts UNION ALL BY NAME FROM exported_customers WHERE load_type = 'dims')
    QUALIFY row_number() OVER (
        PARTITION BY customer_key, loaded_at
        ORDER BY name_prefix NULLS FIRST, first_name, last_name, birth_date, marital_status, gender NULLS FIRST,
                 email_address, annual_income, total_children, education_level, occupation, home_owner) = 1
    UNION ALL
    SELECT 'product', product_key, loaded_at, product_price, product_cost, [product_cost::VARCHAR, product_price::VARCHAR],
           count(*) OVER (PARTITION BY product_key, loaded_at)
    FROM (FROM product_extracts UNION ALL BY NAME FROM exported_products WHERE load_type = 'dims')
    QUALIFY row_number() OVER (
        PARTITION BY product_key, loaded_at
        ORDER BY product_subcategory_key, product_sku, product_name, model_name, product_description,
                 product_color NULLS FIRST, product_size, product_style, product_cost, product_price) = 1)
