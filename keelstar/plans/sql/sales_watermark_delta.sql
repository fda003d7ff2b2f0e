-- uses: sales_lines
WITH existing AS (FROM staged_sales WHERE loaded_at < TIMESTAMP '2026-01-01')
SELECT order_sk, order_number, order_line_item, order_date, order_quantity, loaded_at, coalesce(held, 'insert') AS outcome,
       (SELECT coalesce(max(loaded_at), TIMESTAMP '1900-01-01') FROM existing) AS watermark
FROM sales_lines
LEFT JOIN (SELECT DISTINCT order_number, order_line_item, order_date, 'replace' AS held FROM existing)
    USING (order_number, order_line_item, order_date)
WHERE loaded_at >= TIMESTAMP '2026-01-01'
