-- uses: wide_sales
SELECT if(grouping(subcategory) = 1, 'category', 'subcategory') AS grain, category AS category_name,
       subcategory AS subcategory_name, count(DISTINCT order_number) AS total_orders, sum(order_quantity)::BIGINT AS units,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_profit), 0) AS profit
FROM (SELECT *, coalesce(category_name, 'Unknown') AS category, coalesce(subcategory_name, 'Unknown') AS subcategory
      FROM wide_sales)
GROUP BY GROUPING SETS ((category), (category, subcategory))
