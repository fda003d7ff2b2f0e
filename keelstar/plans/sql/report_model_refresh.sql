-- uses: wide_sales, current_customers
SELECT order_number, order_line_item, order_date, order_quantity,
       if(calendar_year BETWEEN 2020 AND 2026, year_month, NULL) AS year_month, product_name, subcategory_name,
       category_name, occupation, annual_income, country, continent, line_revenue AS revenue, line_profit AS profit
FROM wide_sales LEFT JOIN current_customers USING (customer_key)
