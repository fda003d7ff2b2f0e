SELECT 'product_subcategory' AS link_type, product_key AS child_key, product_subcategory_key AS parent_key,
       count(*) AS extract_rows
FROM product_extracts ANTI JOIN product_subcategories USING (product_subcategory_key) GROUP BY ALL
UNION ALL
SELECT 'subcategory_category', product_subcategory_key, product_category_key, count(product_key)
FROM product_subcategories
ANTI JOIN product_categories USING (product_category_key)
LEFT JOIN product_extracts USING (product_subcategory_key)
GROUP BY ALL
