-- uses: export_rows
SELECT load_type, is_valid, file_id, line_no, strptime(field['ReturnDate'], '%d/%m/%Y')::DATE AS return_date,
       field['TerritoryKey']::BIGINT AS territory_key, field['ProductKey']::BIGINT AS product_key,
       field['ReturnQuantity']::SMALLINT AS return_quantity, loaded_at, batch_id
FROM export_rows WHERE target_table = 'fact_returns'
