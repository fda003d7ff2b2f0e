SELECT order_date, count(*) AS deliveries, count(*) FILTER (loaded_at::DATE - order_date > 31) AS late_deliveries,
       max(loaded_at::DATE - order_date)::INT AS max_delay_days, max(loaded_at) AS last_loaded_at
FROM staged_sales GROUP BY order_date
