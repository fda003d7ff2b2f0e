-- uses: current_products
SELECT product_key, product_name, product_cost, product_price, p.product_subcategory_key, subcategory_name,
       s.product_category_key, category_name
FROM current_products p
LEFT JOIN product_subcategories s USING (product_subcategory_key)
LEFT JOIN product_categories USING (product_category_key)
