-- uses: sales_lines
FROM sales_lines
