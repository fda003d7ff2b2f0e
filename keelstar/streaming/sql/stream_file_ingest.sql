-- uses: file_load_verdicts, exported_sales, exported_returns
SELECT file_id, target_table, load_status, count(line_no) AS row_count,
       coalesce(sum(coalesce(order_quantity, return_quantity)), 0)::BIGINT AS total_quantity,
       min(coalesce(order_date, return_date)) AS first_date, max(coalesce(order_date, return_date)) AS last_date
FROM file_load_verdicts
LEFT JOIN (FROM exported_sales WHERE is_valid UNION ALL BY NAME FROM exported_returns WHERE is_valid) USING (file_id)
WHERE target_table IN ('fact_sales', 'fact_returns') AND verdict != 'missing'
GROUP BY file_id, target_table, load_status
