-- uses: product_totals
SELECT * EXCLUDE (revenue) FROM product_totals WHERE total_returns * 10 > total_orders
