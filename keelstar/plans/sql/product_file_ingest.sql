-- uses: exported_products, valid_files
SELECT * EXCLUDE (load_type) FROM exported_products
WHERE loaded_at = (SELECT max(run_at) FROM valid_files WHERE target_table = 'dim_product')
