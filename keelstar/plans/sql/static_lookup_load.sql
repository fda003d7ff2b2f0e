SELECT 'dim_product_category' AS stored_table, product_category_key AS lookup_key, category_name AS lookup_name,
       NULL::BIGINT AS parent_key
FROM product_categories
UNION ALL
SELECT 'dim_product_subcategory', product_subcategory_key, subcategory_name, product_category_key FROM product_subcategories
