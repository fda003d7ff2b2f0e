-- uses: wide_facts
SELECT year_month, product_key, count(order_number) AS line_count, count(DISTINCT order_number) AS total_orders,
       coalesce(sum(order_quantity), 0)::BIGINT AS units, coalesce(sum(return_quantity), 0)::BIGINT AS total_returns
FROM wide_facts GROUP BY ALL
