-- uses: wide_sales
SELECT order_date, coalesce(continent, 'Unknown') AS continent, count(*) AS line_count, sum(order_quantity)::BIGINT AS units,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_profit), 0) AS profit
FROM wide_sales GROUP BY ALL
