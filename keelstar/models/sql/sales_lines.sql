-- The latest delivery of each order line.
SELECT md5(order_number || '-' || order_line_item || '-' || strftime(order_date, '%Y-%m-%d')) AS order_sk, *
FROM staged_sales
QUALIFY row_number() OVER (
    PARTITION BY order_number, order_line_item, order_date
    ORDER BY loaded_at DESC, product_key, customer_key, order_quantity, territory_key, stock_date, batch_id) = 1
