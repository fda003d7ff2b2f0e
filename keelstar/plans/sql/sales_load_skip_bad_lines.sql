-- uses: exported_sales
SELECT md5(order_number || '-' || order_line_item || '-' || order_date) AS order_sk,
       * EXCLUDE (load_type, is_valid, file_id, line_no)
FROM exported_sales
QUALIFY row_number() OVER (
    PARTITION BY order_number, order_line_item, order_date
    ORDER BY loaded_at DESC, product_key, customer_key, order_quantity, territory_key, stock_date) = 1
