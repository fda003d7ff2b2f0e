-- uses: wide_facts
SELECT territory_key, year_month, region_name, count(DISTINCT order_number) AS total_orders,
       coalesce(sum(return_quantity), 0)::BIGINT AS total_returns, total_returns / nullif(total_orders, 0) AS return_rate
FROM wide_facts GROUP BY 1, 2, 3
