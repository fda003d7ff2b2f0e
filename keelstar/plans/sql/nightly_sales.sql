-- Sales staging once the valid incremental files are added; `is_latest` marks the rows of the fact.
-- uses: exported_sales
SELECT *, row_number() OVER (
    PARTITION BY order_number, order_line_item, order_date
    ORDER BY loaded_at DESC, product_key, customer_key, order_quantity, territory_key, stock_date, batch_id) = 1 AS is_latest
FROM (FROM staged_sales UNION ALL BY NAME FROM exported_sales WHERE is_valid AND load_type = 'incremental')
