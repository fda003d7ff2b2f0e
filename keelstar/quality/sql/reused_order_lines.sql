SELECT order_number, order_line_item, count(DISTINCT order_date) AS date_count, min(order_date) AS first_date,
       max(order_date) AS last_date, count(DISTINCT customer_key) AS customer_count
FROM staged_sales GROUP BY ALL HAVING date_count > 1
