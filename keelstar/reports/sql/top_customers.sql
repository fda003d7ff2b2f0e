-- uses: wide_sales, current_customers, proper_names
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_key))::INT AS place, customer_key,
       coalesce(nullif(trim(name_prefix, ' '), '') || ' ', '') || f.proper || ' ' || l.proper AS full_name,
       revenue, total_orders, annual_income, occupation, education_level, marital_status, home_owner, total_children, birth_date
FROM (SELECT customer_key, coalesce(sum(line_revenue), 0) AS revenue, count(DISTINCT order_number) AS total_orders
      FROM wide_sales GROUP BY ALL)
JOIN current_customers USING (customer_key)
JOIN proper_names f ON f.name = first_name
JOIN proper_names l ON l.name = last_name
QUALIFY place <= 100
