WITH checked(column_name, value, is_fine) AS (
    SELECT 'order_line_item', order_line_item::VARCHAR, order_line_item BETWEEN 1 AND 8 FROM staged_sales
    UNION ALL SELECT 'order_quantity', order_quantity::VARCHAR, order_quantity BETWEEN 1 AND 4 FROM staged_sales
    UNION ALL SELECT 'order_number', order_number, length(order_number) <= 20 FROM staged_sales
    UNION ALL SELECT 'return_quantity', return_quantity::VARCHAR, return_quantity IN (1, 2) FROM staged_returns
    UNION ALL SELECT 'total_children', total_children::VARCHAR, total_children BETWEEN 0 AND 5 FROM customer_extracts
    UNION ALL SELECT 'marital_status', marital_status, marital_status IN ('M', 'S') FROM customer_extracts
    UNION ALL SELECT 'gender', gender, gender IN ('M', 'F') FROM customer_extracts
    UNION ALL SELECT 'home_owner', home_owner, home_owner IN ('Y', 'N') FROM customer_extracts
    UNION ALL SELECT 'first_name', first_name, length(first_name) <= 50 FROM customer_extracts
    UNION ALL SELECT 'last_name', last_name, length(last_name) <= 50 FROM customer_extracts
    UNION ALL SELECT 'email_address', email_address, length(email_address) <= 100 FROM customer_extracts
    UNION ALL SELECT 'product_style', product_style, product_style IN ('U', 'M', 'W', '0') FROM product_extracts
    UNION ALL SELECT 'product_name', product_name, length(product_name) <= 100 FROM product_extracts
    UNION ALL SELECT 'product_description', product_description, length(product_description) <= 500 FROM product_extracts)
SELECT column_name, count(checked.column_name) AS checked_rows, count(*) FILTER (NOT is_fine) AS failed_rows,
       count(DISTINCT value) FILTER (NOT is_fine) AS failed_values
FROM unnest(['order_line_item', 'order_quantity', 'order_number', 'return_quantity', 'total_children', 'marital_status',
             'gender', 'home_owner', 'first_name', 'last_name', 'email_address', 'product_style', 'product_name',
             'product_description']) rules(column_name)
LEFT JOIN checked USING (column_name)
GROUP BY ALL
