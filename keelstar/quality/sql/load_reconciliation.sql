-- uses: sales_lines, return_totals
WITH staged(target_table, batch_id, row_total, latest_keys) AS (
    SELECT 'fact_sales', s.batch_id, count(*),
           count(DISTINCT (order_number, order_line_item, order_date)) FILTER (s.loaded_at = l.loaded_at)
    FROM staged_sales s JOIN sales_lines l USING (order_number, order_line_item, order_date) GROUP BY s.batch_id
    UNION ALL
    SELECT 'fact_returns', s.batch_id, count(*), count(DISTINCT return_sk) FILTER (s.loaded_at = t.loaded_at)
    FROM staged_returns s JOIN return_totals t USING (return_date, territory_key, product_key) GROUP BY s.batch_id
    UNION ALL SELECT 'dim_customer', batch_id, count(*), NULL FROM customer_extracts GROUP BY batch_id
    UNION ALL SELECT 'dim_product', batch_id, count(*), NULL FROM product_extracts GROUP BY batch_id),
logged AS (
    SELECT target_table, batch_id, sum(row_count) FILTER (load_status = 'success') AS logged_total
    FROM load_log WHERE target_table IN ('fact_sales', 'fact_returns', 'dim_customer', 'dim_product') GROUP BY ALL)
SELECT target_table, batch_id, coalesce(logged_total, 0)::BIGINT AS logged_rows, coalesce(row_total, 0) AS staged_rows,
       staged_rows - logged_rows AS difference, if(target_table LIKE 'fact%', coalesce(latest_keys, 0), NULL) AS fact_rows
FROM logged FULL JOIN staged USING (target_table, batch_id)
