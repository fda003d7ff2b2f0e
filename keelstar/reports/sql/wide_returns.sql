-- Returns with current product and territory attributes.
-- uses: return_totals, product_hierarchy
SELECT r.*, year(return_date)::INT AS calendar_year, strftime(return_date, '%Y%m')::INT AS year_month,
       product_name, category_name, product_price, product_cost, region_name, country, continent
FROM return_totals r LEFT JOIN product_hierarchy USING (product_key) LEFT JOIN territories USING (territory_key)
