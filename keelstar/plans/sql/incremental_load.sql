-- uses: nightly_sales, nightly_returns
SELECT 'fact_sales' AS fact_table, md5(order_number || '-' || order_line_item || '-' || order_date) AS fact_sk,
       order_date AS fact_date, product_key, territory_key, order_quantity::BIGINT AS quantity, loaded_at, batch_id
FROM nightly_sales WHERE is_latest
UNION ALL
SELECT 'fact_returns', md5(return_date || '-' || territory_key || '-' || product_key), return_date, product_key,
       territory_key, sum(return_quantity)::BIGINT, loaded_at, max(batch_id)
FROM nightly_returns WHERE is_latest GROUP BY return_date, territory_key, product_key, loaded_at
