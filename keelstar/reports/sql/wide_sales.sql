-- Sales lines with current product and territory attributes.
-- uses: sales_lines, product_hierarchy
SELECT l.*, year(order_date)::INT AS calendar_year, strftime(order_date, '%Y%m')::INT AS year_month,
       product_name, subcategory_name, category_name, product_price, product_cost, region_name, country, continent,
       (order_quantity * product_price)::DECIMAL(38, 2) AS line_revenue,
       (order_quantity * (product_price - product_cost))::DECIMAL(38, 4) AS line_profit
FROM sales_lines l LEFT JOIN product_hierarchy USING (product_key) LEFT JOIN territories USING (territory_key)
