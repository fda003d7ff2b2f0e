-- uses: monthly_sales
SELECT year_month, unique_customers, total_orders, revenue, revenue::DOUBLE / nullif(unique_customers, 0) AS revenue_per_customer
FROM monthly_sales
