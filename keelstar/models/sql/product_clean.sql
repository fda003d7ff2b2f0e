SELECT * REPLACE (
    CASE WHEN product_color IS NULL THEN 'N/A' ELSE product_color END AS product_color,
    CASE product_size WHEN '0' THEN 'N/A' ELSE product_size END AS product_size,
    CASE product_style WHEN '0' THEN 'N/A' ELSE product_style END AS product_style)
FROM product_extracts
