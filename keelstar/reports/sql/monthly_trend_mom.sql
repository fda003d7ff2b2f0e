-- uses: monthly_sales
SELECT * EXCLUDE (unique_customers), revenue - lag(revenue, 1, 0) OVER w AS revenue_change,
       profit - lag(profit, 1, 0) OVER w AS profit_change, total_orders - lag(total_orders, 1, 0) OVER w AS orders_change
FROM monthly_sales
WINDOW w AS (ORDER BY year_month)
