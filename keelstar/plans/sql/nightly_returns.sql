-- Returns staging once the valid incremental files are added; `is_latest` marks the rows that count.
-- uses: exported_returns
SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY return_date, territory_key, product_key) AS is_latest
FROM (FROM staged_returns UNION ALL BY NAME FROM exported_returns WHERE is_valid AND load_type = 'incremental')
