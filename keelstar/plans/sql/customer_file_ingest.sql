-- uses: exported_customers
SELECT * EXCLUDE (load_type) FROM exported_customers
