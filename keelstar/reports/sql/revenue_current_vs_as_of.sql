-- uses: wide_sales, sales_priced_as_of
SELECT year_month, coalesce(sum(line_revenue), 0) AS current_revenue, coalesce(sum(revenue), 0) AS as_of_revenue,
       coalesce(sum(line_profit), 0) AS current_profit, coalesce(sum(profit), 0) AS as_of_profit,
       count(*) FILTER (c.product_price != h.product_price) AS repriced_lines
FROM wide_sales c JOIN sales_priced_as_of h USING (order_number, order_line_item, order_date)
GROUP BY ALL
