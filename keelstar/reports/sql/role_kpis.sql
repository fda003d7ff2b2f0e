-- uses: visible_territories, wide_facts
SELECT role_name, count(DISTINCT territory_key) AS territory_count, coalesce(sum(line_revenue), 0) AS revenue,
       coalesce(sum(line_profit), 0) AS profit, count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS unique_customers, coalesce(sum(return_quantity), 0)::BIGINT AS total_returns,
       total_returns / nullif(total_orders, 0) AS return_rate
FROM (SELECT DISTINCT role_name FROM access_roles)
LEFT JOIN visible_territories USING (role_name)
LEFT JOIN wide_facts USING (territory_key)
GROUP BY role_name
