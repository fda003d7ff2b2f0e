-- uses: wide_facts
SELECT coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_profit), 0) AS profit,
       count(DISTINCT order_number) AS total_orders, coalesce(sum(return_quantity), 0)::BIGINT AS total_returns,
       total_returns / nullif(total_orders, 0) AS return_rate, count(DISTINCT customer_key) AS unique_customers,
       revenue::DOUBLE / nullif(unique_customers, 0) AS revenue_per_customer
FROM wide_facts
