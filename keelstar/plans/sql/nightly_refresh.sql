-- uses: nightly_sales, nightly_returns, nightly_sightings, valid_files, export_rows
WITH territory_files AS (
    FROM valid_files WHERE load_type = 'dims' AND target_table = 'dim_territory' QUALIFY run_at = max(run_at) OVER ()),
known AS (
    SELECT field['SalesTerritoryKey']::BIGINT AS territory_key FROM export_rows SEMI JOIN territory_files USING (file_id)
    UNION SELECT territory_key FROM territories WHERE NOT EXISTS (FROM territory_files)),
prices AS (
    SELECT natural_key AS product_key, arg_max(amount, loaded_at) AS price, arg_max(cost, loaded_at) AS cost
    FROM nightly_sightings WHERE dimension_name = 'product' GROUP BY ALL)
SELECT strftime(coalesce(order_date, return_date), '%Y%m')::INT AS year_month, territory_key,
       territory_key IN (FROM known) AS territory_known, count(order_number) AS line_count,
       count(DISTINCT order_number) AS total_orders, coalesce(sum(order_quantity * price), 0)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(order_quantity * (price - cost)), 0)::DECIMAL(38, 4) AS profit,
       coalesce(sum(return_quantity), 0)::BIGINT AS total_returns
FROM (FROM nightly_sales UNION ALL BY NAME FROM nightly_returns) LEFT JOIN prices USING (product_key)
WHERE is_latest
GROUP BY 1, 2
