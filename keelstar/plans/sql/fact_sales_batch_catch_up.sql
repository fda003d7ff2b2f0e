SELECT md5(order_number || '-' || order_line_item || '-' || order_date) AS order_sk, s.*
FROM staged_sales s
LEFT JOIN (SELECT batch_id, min(log_id) AS place FROM load_log
           WHERE target_table = 'fact_sales' AND load_status = 'success' GROUP BY ALL) USING (batch_id)
QUALIFY row_number() OVER (
    PARTITION BY order_number, order_line_item, order_date
    ORDER BY place DESC NULLS LAST, batch_id DESC,
             product_key, customer_key, order_quantity, territory_key, stock_date, loaded_at) = 1
