-- uses: sales_lines
SELECT arrived_at, strftime(order_date, '%Y%m')::INT AS year_month, count(*) AS late_lines,
       max(arrived_at::DATE - order_date)::INT AS max_delay_days, sum(order_quantity)::BIGINT AS units
FROM sales_lines
JOIN (SELECT order_number, order_line_item, order_date, min(loaded_at) AS arrived_at FROM staged_sales GROUP BY ALL)
    USING (order_number, order_line_item, order_date)
WHERE arrived_at::DATE - order_date > 31 AND arrived_at > (SELECT min(loaded_at) FROM staged_sales)
GROUP BY ALL
