-- uses: wide_sales, wide_returns
FROM wide_sales UNION ALL BY NAME FROM wide_returns
