-- uses: valid_files, exported_sales, sales_lines
SELECT order_number, order_line_item, order_date, f.product_key, f.order_quantity, f.batch_id,
       if(l.order_sk IS NULL, 'inserted', 'replaced') AS outcome, l.order_quantity AS previous_quantity
FROM exported_sales f LEFT JOIN sales_lines l USING (order_number, order_line_item, order_date)
WHERE file_id = (SELECT file_id FROM valid_files WHERE load_type = 'incremental' AND target_table = 'fact_sales'
                 ORDER BY run_at DESC, file_id DESC LIMIT 1)
QUALIFY row_number() OVER (
    PARTITION BY order_number, order_line_item, order_date ORDER BY f.product_key, f.customer_key, f.order_quantity) = 1
