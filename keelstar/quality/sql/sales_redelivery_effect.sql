WITH deliveries AS (
    SELECT order_number, order_line_item, order_date, loaded_at, count(*) AS copies,
           min((product_key, customer_key, order_quantity, territory_key, stock_date)) AS content
    FROM staged_sales GROUP BY ALL)
SELECT loaded_at, sum(copies)::BIGINT AS staged_rows, staged_rows - count(*) AS repeated_rows,
       count(*) FILTER (previous IS NULL) AS new_lines, count(*) FILTER (previous = content) AS unchanged_lines,
       count(*) - new_lines - unchanged_lines AS changed_lines,
       (SELECT count(DISTINCT (order_number, order_line_item, order_date)) FROM deliveries e
        WHERE e.loaded_at <= d.loaded_at) AS fact_rows
FROM (SELECT *, lag(content) OVER (PARTITION BY order_number, order_line_item, order_date ORDER BY loaded_at) AS previous
      FROM deliveries) d
GROUP BY loaded_at
