SELECT order_number, order_line_item, order_date, count(*) AS row_count, count(DISTINCT loaded_at) AS load_count,
       count(DISTINCT (product_key, customer_key, order_quantity, territory_key, stock_date)) AS variant_count,
       count(*) FILTER (recency = 1) AS latest_load_rows
FROM (SELECT *, rank() OVER (PARTITION BY order_number, order_line_item, order_date ORDER BY loaded_at DESC) AS recency
      FROM staged_sales)
GROUP BY ALL HAVING row_count > 1
