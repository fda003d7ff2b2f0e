-- uses: calendar_months, wide_sales
SELECT year_month, month_year, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_profit), 0) AS profit,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS unique_customers
FROM calendar_months LEFT JOIN wide_sales USING (year_month)
GROUP BY ALL
