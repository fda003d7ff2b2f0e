-- uses: monthly_sales, wide_sales
SELECT year_month, revenue, profit, lag(revenue, 12, 0) OVER w AS prior_year_revenue,
       lag(profit, 12, 0) OVER w AS prior_year_profit,
       (revenue - prior_year_revenue)::DOUBLE / nullif(prior_year_revenue, 0) AS revenue_growth,
       sum(revenue) OVER in_year AS ytd_revenue, sum(profit) OVER in_year AS ytd_profit,
       (SELECT count(DISTINCT order_number) FROM wide_sales s
        WHERE s.calendar_year = m.year_month // 100 AND s.year_month <= m.year_month) AS ytd_orders
FROM monthly_sales m
WINDOW w AS (ORDER BY year_month), in_year AS (PARTITION BY year_month // 100 ORDER BY year_month)
