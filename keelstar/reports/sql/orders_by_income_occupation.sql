-- uses: wide_sales, current_customers
SELECT CASE WHEN annual_income IS NULL THEN 'Unknown' WHEN annual_income < 40000 THEN 'Low'
            WHEN annual_income >= 80000 THEN 'High' ELSE 'Average' END AS income_level,
       coalesce(occupation, 'Unknown') AS occupation, count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS unique_customers, coalesce(sum(line_revenue), 0) AS revenue
FROM wide_sales LEFT JOIN current_customers USING (customer_key)
GROUP BY ALL
