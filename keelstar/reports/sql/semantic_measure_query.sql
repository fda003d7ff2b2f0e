-- uses: wide_sales, wide_returns, sales_priced_as_of, visible_territories, current_customers
WITH sold AS (
    SELECT role_name, calendar_year, coalesce(category_name, 'Unknown') AS category_name,
           CASE WHEN annual_income IS NULL THEN 'Unknown' WHEN annual_income < 40000 THEN 'Low'
                WHEN annual_income < 80000 THEN 'Average' ELSE 'High' END AS income_level,
           sum(revenue) AS money, sum(profit) AS margin,
           count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count
    FROM wide_sales JOIN sales_priced_as_of USING (order_number, order_line_item, order_date)
    JOIN visible_territories USING (territory_key) LEFT JOIN current_customers USING (customer_key)
    GROUP BY ALL
), returned AS (
    SELECT role_name, calendar_year, coalesce(category_name, 'Unknown') AS category_name, sum(return_quantity) AS units
    FROM wide_returns JOIN visible_territories USING (territory_key) GROUP BY ALL
)
SELECT role_name, calendar_year, category_name, coalesce(income_level, 'Unknown') AS income_level,
       coalesce(money, 0) AS revenue, coalesce(margin, 0) AS profit, coalesce(order_count, 0) AS total_orders,
       coalesce(units, 0)::BIGINT AS total_returns, coalesce(customer_count, 0) AS unique_customers,
       total_returns / order_count AS return_rate, revenue::DOUBLE / customer_count AS revenue_per_customer
FROM sold FULL JOIN returned USING (role_name, calendar_year, category_name)
