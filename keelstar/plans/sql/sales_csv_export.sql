SELECT batch_id, concat_ws(',', strftime(order_date, '%d/%m/%Y'), strftime(stock_date, '%d/%m/%Y'),
                           if(regexp_matches(printable, '[",]'), '"' || replace(printable, '"', '""') || '"', printable),
                           product_key, customer_key, territory_key, order_line_item, order_quantity) AS line_text
FROM (SELECT *, regexp_replace(order_number, '[\r\n]|[^\x00-\xFF]', '?', 'g') AS printable FROM staged_sales)
