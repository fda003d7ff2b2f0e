-- uses: sales_lines, return_totals, customer_sightings, product_sightings
SELECT stored_table, row_count, coalesce(current_rows, row_count) AS current_rows,
       coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'dim_product', count(*), count(DISTINCT product_key), sum(product_price) FROM product_sightings WHERE opens
    UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_key), sum(annual_income)::BIGINT
              FROM customer_sightings WHERE opens
    UNION ALL SELECT 'fact_sales', count(*), NULL, sum(order_quantity)::BIGINT FROM sales_lines
    UNION ALL SELECT 'fact_returns', count(*), NULL, (SELECT sum(return_quantity)::BIGINT FROM staged_returns) FROM return_totals
    UNION ALL SELECT 'dim_territory', count(*), NULL, 0 FROM territories
    UNION ALL SELECT 'dim_product_category', count(*), NULL, 0 FROM product_categories
    UNION ALL SELECT 'dim_product_subcategory', count(*), NULL, 0 FROM product_subcategories
    UNION ALL SELECT 'dim_calendar', DATE '2027-01-01' - DATE '2020-01-01', NULL, 0
) totals(stored_table, row_count, current_rows, total)
