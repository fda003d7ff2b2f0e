-- uses: sales_lines, customer_sightings
SELECT year(order_date)::INT AS calendar_year, coalesce(occupation, 'Unknown') AS occupation,
       coalesce(marital_status, 'Unknown') AS marital_status, coalesce(home_owner, 'Unknown') AS home_owner,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS unique_customers,
       count(*) AS line_count, sum(order_quantity)::BIGINT AS units
FROM (
    SELECT l.*, occupation, marital_status, home_owner
    FROM sales_lines l LEFT JOIN customer_sightings c USING (customer_key)
    QUALIFY row_number() OVER (
        PARTITION BY order_number, order_line_item, order_date
        ORDER BY if(c.loaded_at::DATE <= order_date, c.loaded_at, NULL) DESC NULLS LAST, c.loaded_at) = 1)
GROUP BY ALL
