WITH deliveries AS (
    SELECT 'fact_sales' AS target_table, batch_id, order_quantity AS quantity,
           loaded_at < max(loaded_at) OVER line AS superseded,
           row_number() OVER (line ORDER BY loaded_at DESC, product_key, customer_key, order_quantity, territory_key,
                                            stock_date, batch_id) = 1 AS kept
    FROM staged_sales WINDOW line AS (PARTITION BY order_number, order_line_item, order_date)
    UNION ALL
    SELECT 'fact_returns', batch_id, return_quantity, loaded_at < max(loaded_at) OVER same, loaded_at = max(loaded_at) OVER same
    FROM staged_returns WINDOW same AS (PARTITION BY return_date, territory_key, product_key)
)
SELECT target_table, batch_id, count(*) FILTER (superseded) AS superseded_rows,
       count(*) FILTER (NOT superseded AND NOT kept) AS repeated_rows, count(*) FILTER (kept) AS kept_rows,
       coalesce(sum(quantity) FILTER (kept), 0)::BIGINT AS kept_quantity
FROM deliveries GROUP BY ALL
