-- uses: visible_territories, wide_facts
SELECT role_name, if(order_sk IS NULL, 'fact_returns', 'fact_sales') AS fact_table, coalesce(order_sk, return_sk) AS fact_sk,
       territory_key, product_key, coalesce(order_quantity, return_quantity) AS quantity
FROM visible_territories JOIN wide_facts USING (territory_key)
