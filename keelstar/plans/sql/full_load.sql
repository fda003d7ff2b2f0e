-- uses: valid_files, export_rows, exported_sales, exported_returns, exported_customers, exported_products
WITH chosen AS (
    SELECT file_id FROM valid_files WHERE load_type = 'full' QUALIFY run_at = max(run_at) OVER (PARTITION BY target_table)),
loaded AS (
    SELECT 'fact_sales' AS stored_table, order_quantity::DECIMAL(38, 2) AS amount, row_number() OVER (
        PARTITION BY order_number, order_line_item, order_date ORDER BY product_key, customer_key, order_quantity) AS n
    FROM exported_sales SEMI JOIN chosen USING (file_id)
    UNION ALL
    SELECT 'fact_returns', return_quantity, row_number() OVER (PARTITION BY return_date, territory_key, product_key)
    FROM exported_returns SEMI JOIN chosen USING (file_id)
    UNION ALL
    SELECT 'dim_customer', annual_income, row_number() OVER (
        PARTITION BY customer_key ORDER BY name_prefix NULLS FIRST, first_name, last_name, birth_date, marital_status,
                                           gender NULLS FIRST, email_address, annual_income)
    FROM exported_customers SEMI JOIN chosen USING (file_id)
    UNION ALL
    SELECT 'dim_product', product_price, row_number() OVER (
        PARTITION BY product_key ORDER BY product_subcategory_key, product_sku, product_name, model_name, product_description,
                                          product_color NULLS FIRST, product_size, product_style, product_cost, product_price)
    FROM exported_products SEMI JOIN chosen USING (file_id)
    UNION ALL
    SELECT 'dim_territory', 0, row_number() OVER (PARTITION BY field['SalesTerritoryKey']::BIGINT)
    FROM export_rows SEMI JOIN chosen USING (file_id) WHERE target_table = 'dim_territory'),
per_table AS (
    FROM (SELECT unnest(['fact_sales', 'fact_returns', 'dim_customer', 'dim_product', 'dim_territory']) AS stored_table)
    LEFT JOIN loaded USING (stored_table))
SELECT 'staging' AS layer, stored_table, count(n) AS row_count, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS control_total
FROM per_table GROUP BY stored_table
UNION ALL
SELECT 'mart', stored_table, count(*) FILTER (n = 1), coalesce(sum(amount) FILTER (n = 1 OR stored_table = 'fact_returns'), 0)
FROM per_table GROUP BY stored_table
UNION ALL SELECT 'mart', 'dim_calendar', DATE '2027-01-01' - DATE '2020-01-01', 0
UNION ALL SELECT 'mart', 'dim_product_category', count(*), 0 FROM product_categories
UNION ALL SELECT 'mart', 'dim_product_subcategory', count(*), 0 FROM product_subcategories
