SELECT 'customer' AS dimension_name, loaded_at, customer_key AS natural_key, count(*) AS row_count,
       count(DISTINCT c) AS variant_count,
       count(DISTINCT (annual_income, marital_status, home_owner, occupation)) > 1 AS tracked_conflict
FROM customer_extracts c GROUP BY loaded_at, customer_key HAVING count(*) > 1
UNION ALL
SELECT 'product', loaded_at, product_key, count(*), count(DISTINCT p), count(DISTINCT (product_cost, product_price)) > 1
FROM product_extracts p GROUP BY loaded_at, product_key HAVING count(*) > 1
