-- uses: wide_sales, calendar_months
WITH placed AS (
    SELECT c.country, k.category_name, year_month AS sold_in, order_number, line_revenue, line_profit
    FROM wide_sales s, unnest([coalesce(s.country, 'Unknown'), NULL]) c(country),
         unnest([coalesce(s.category_name, 'Unknown'), NULL]) k(category_name)
    WHERE calendar_year BETWEEN 2020 AND 2026
), spans AS (
    SELECT shown.year_month, seen.year_month AS sold_in, shown.year_month // 100 = seen.year_month // 100 AS same_year,
           (shown.year_month // 100 - seen.year_month // 100) * 12 + shown.year_month % 100 - seen.year_month % 100 AS age
    FROM calendar_months shown JOIN calendar_months seen ON seen.year_month BETWEEN shown.year_month - 100 AND shown.year_month
)
SELECT c.country, c.category_name, year_month,
       coalesce(sum(line_revenue) FILTER (age = 0), 0) AS revenue,
       coalesce(sum(line_profit) FILTER (age = 0), 0) AS profit,
       count(DISTINCT order_number) FILTER (age = 0) AS total_orders,
       revenue - coalesce(sum(line_revenue) FILTER (age = 1), 0) AS revenue_change,
       profit - coalesce(sum(line_profit) FILTER (age = 1), 0) AS profit_change,
       total_orders - count(DISTINCT order_number) FILTER (age = 1) AS orders_change,
       coalesce(sum(line_revenue) FILTER (age = 12), 0) AS prior_year_revenue,
       coalesce(sum(line_profit) FILTER (age = 12), 0) AS prior_year_profit,
       count(DISTINCT order_number) FILTER (age = 12) AS prior_year_orders,
       coalesce(sum(line_revenue) FILTER (same_year), 0) AS ytd_revenue,
       coalesce(sum(line_profit) FILTER (same_year), 0) AS ytd_profit,
       count(DISTINCT order_number) FILTER (same_year) AS ytd_orders,
       (profit * 1.1)::DECIMAL(38, 6) AS adjusted_profit
FROM (SELECT DISTINCT country, category_name FROM placed) c JOIN spans ON true
LEFT JOIN placed p ON p.sold_in = spans.sold_in
    AND p.country IS NOT DISTINCT FROM c.country AND p.category_name IS NOT DISTINCT FROM c.category_name
GROUP BY c.country, c.category_name, year_month
