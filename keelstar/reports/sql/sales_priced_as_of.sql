-- uses: sales_lines, product_sightings
SELECT order_number, order_line_item, order_date, product_key, scd_version, product_price,
       (order_quantity * product_price)::DECIMAL(38, 2) AS revenue,
       (order_quantity * (product_price - product_cost))::DECIMAL(38, 4) AS profit
FROM sales_lines LEFT JOIN product_sightings p USING (product_key)
QUALIFY row_number() OVER (
    PARTITION BY order_number, order_line_item, order_date
    ORDER BY if(p.loaded_at::DATE <= order_date, p.loaded_at, NULL) DESC NULLS LAST, p.loaded_at) = 1
