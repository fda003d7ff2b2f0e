-- uses: product_totals
WITH candidates AS (FROM product_totals WHERE revenue IS NOT NULL)
FROM (
    SELECT 'orders' AS ranking, (row_number() OVER (ORDER BY total_orders DESC, product_key))::INT AS place, * FROM candidates
    UNION ALL SELECT 'revenue', (row_number() OVER (ORDER BY revenue DESC, product_key))::INT, * FROM candidates
    UNION ALL SELECT 'return_rate', (row_number() OVER (ORDER BY return_rate DESC, product_key))::INT, * FROM candidates)
WHERE place <= 10
