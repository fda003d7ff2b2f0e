-- uses: wide_sales
WITH monthly AS (
    SELECT product_key, date_trunc('month', order_date) AS first_day, count(DISTINCT order_number) AS orders,
           sum(line_revenue)::DECIMAL(30, 2) AS earned, sum(line_profit)::DECIMAL(30, 4) AS gained
    FROM wide_sales WHERE product_price IS NOT NULL AND calendar_year BETWEEN 2020 AND 2026 GROUP BY ALL)
SELECT product_key, strftime(first_day, '%Y%m')::INT AS year_month, coalesce(m.orders, 0) AS total_orders,
       coalesce(m.earned, 0)::DECIMAL(38, 2) AS revenue, coalesce(m.gained, 0)::DECIMAL(38, 4) AS profit,
       (coalesce(p.orders, 0) * 1.1)::DECIMAL(38, 1) AS order_target,
       (coalesce(p.earned, 0) * 1.1)::DECIMAL(38, 3) AS revenue_target,
       (coalesce(p.gained, 0) * 1.1)::DECIMAL(38, 5) AS profit_target,
       coalesce(m.earned, 0) * 10 >= coalesce(p.earned, 0) * 11 AS revenue_met
FROM monthly m
FULL JOIN (SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day) FROM monthly) p USING (product_key, first_day)
WHERE year(first_day) <= 2026
