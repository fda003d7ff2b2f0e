-- uses: sales_priced_as_of, current_products, calendar_months
WITH sold AS (
    SELECT product_key, strftime(order_date, '%Y%m')::INT AS year_month,
           count(DISTINCT order_number) AS order_count, sum(revenue) AS money, sum(profit) AS margin
    FROM sales_priced_as_of WHERE year(order_date) BETWEEN 2020 AND 2026 GROUP BY ALL
), months AS (
    SELECT product_key, year_month, product_name,
           coalesce(order_count, 0) AS total_orders, coalesce(money, 0) AS revenue, coalesce(margin, 0) AS profit
    FROM (FROM current_products SEMI JOIN sold USING (product_key)) JOIN calendar_months ON true
    LEFT JOIN sold USING (product_key, year_month)
)
SELECT *, (lag(total_orders, 1, 0) OVER series * 1.1)::DECIMAL(38, 1) AS order_target,
       (lag(revenue, 1, 0) OVER series * 1.1)::DECIMAL(38, 3) AS revenue_target,
       (lag(profit, 1, 0) OVER series * 1.1)::DECIMAL(38, 5) AS profit_target,
       (profit * 1.05)::DECIMAL(38, 6) AS adjusted_profit,
       (revenue * 1.05 - (revenue - profit))::DECIMAL(38, 4) AS repriced_profit
FROM months WINDOW series AS (PARTITION BY product_key ORDER BY year_month)
