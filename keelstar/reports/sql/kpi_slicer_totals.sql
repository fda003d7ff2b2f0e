-- uses: wide_facts
SELECT calendar_year, continent, category_name, coalesce(sum(line_revenue), 0) AS revenue,
       coalesce(sum(line_profit), 0) AS profit, count(DISTINCT order_number) AS total_orders,
       coalesce(sum(return_quantity), 0)::BIGINT AS total_returns, total_returns / nullif(total_orders, 0) AS return_rate
FROM (SELECT * REPLACE (coalesce(continent, 'Unknown') AS continent, coalesce(category_name, 'Unknown') AS category_name)
      FROM wide_facts)
GROUP BY CUBE (calendar_year, continent, category_name)
HAVING count(*) > 0
