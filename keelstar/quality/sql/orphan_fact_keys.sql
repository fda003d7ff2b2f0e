-- uses: wide_facts
SELECT if(order_sk IS NULL, 'fact_returns', 'fact_sales') AS fact_table, key_type, key_value, count(*) AS fact_rows,
       sum(coalesce(order_quantity, return_quantity))::BIGINT AS quantity
FROM (
    SELECT *, 'customer' AS key_type, customer_key::VARCHAR AS key_value
    FROM wide_facts WHERE order_sk IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM customer_extracts)
    UNION ALL SELECT *, 'product', product_key::VARCHAR FROM wide_facts WHERE product_name IS NULL
    UNION ALL SELECT *, 'territory', territory_key::VARCHAR FROM wide_facts WHERE region_name IS NULL
    UNION ALL SELECT *, 'date', coalesce(order_date, return_date)::VARCHAR
              FROM wide_facts WHERE calendar_year NOT BETWEEN 2020 AND 2026)
GROUP BY ALL
