-- uses: wide_facts
SELECT product_key, product_name, count(DISTINCT order_number) AS total_orders, sum(line_revenue) AS revenue,
       coalesce(sum(return_quantity), 0)::BIGINT AS total_returns, total_returns / nullif(total_orders, 0) AS return_rate
FROM wide_facts GROUP BY product_key, product_name
