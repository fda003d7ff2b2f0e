-- uses: export_rows
SELECT load_type, is_valid, file_id, line_no, field['OrderNumber'] AS order_number,
       field['OrderLineItem']::SMALLINT AS order_line_item, strptime(field['OrderDate'], '%d/%m/%Y')::DATE AS order_date,
       field['ProductKey']::BIGINT AS product_key, field['CustomerKey']::BIGINT AS customer_key,
       field['OrderQuantity']::SMALLINT AS order_quantity, field['TerritoryKey']::BIGINT AS territory_key,
       strptime(field['StockDate'], '%d/%m/%Y')::DATE AS stock_date, loaded_at, batch_id
FROM export_rows WHERE target_table = 'fact_sales'
