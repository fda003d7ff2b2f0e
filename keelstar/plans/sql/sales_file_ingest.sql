-- uses: exported_sales
SELECT * EXCLUDE (load_type, is_valid) FROM exported_sales WHERE is_valid
