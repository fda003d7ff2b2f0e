-- uses: product_totals, calendar_months, wide_facts
SELECT year_month, product_key, best.product_name, count(DISTINCT order_number) AS total_orders,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_profit), 0) AS profit,
       coalesce(sum(return_quantity), 0)::BIGINT AS total_returns, total_returns / nullif(total_orders, 0) AS return_rate
FROM (SELECT product_key, product_name, unnest((SELECT list(year_month) FROM calendar_months)) AS year_month
      FROM (FROM product_totals WHERE revenue IS NOT NULL ORDER BY revenue DESC, product_key LIMIT 1)) best
LEFT JOIN wide_facts USING (product_key, year_month)
GROUP BY 1, 2, 3
