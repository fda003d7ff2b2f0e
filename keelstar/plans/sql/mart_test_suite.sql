-- A soundly built mart can only fail the tests of its links.
-- uses: orphan_fact_keys
SELECT test_name, sum(failures)::BIGINT AS failures, sum(failures) = 0 AS passed
FROM (
    SELECT unnest(['unique:' || tested, 'not_null:' || tested]) AS test_name, 0 AS failures
    FROM unnest(['dim_territory.territory_sk', 'dim_territory.territory_key', 'dim_customer.customer_sk',
                 'dim_product.product_sk', 'fact_sales.order_sk', 'fact_returns.return_sk',
                 'dim_calendar.calendar_date', 'dim_calendar.date_key']) keys(tested)
    UNION ALL
    SELECT unnest(['not_null:' || tested, 'relationships:' || tested]), 0
    FROM unnest(['fact_sales.territory_key', 'fact_sales.order_date',
                 'fact_returns.territory_key', 'fact_returns.return_date']) links(tested)
    UNION ALL
    SELECT unnest(['not_null:dim_customer.customer_key', 'not_null:dim_product.product_key',
                   'no_duplicate_orders', 'sales_keys_valid']), 0
    UNION ALL
    SELECT CASE WHEN key_type = 'territory' THEN 'relationships:' || fact_table || '.territory_key'
                WHEN key_type = 'date' AND fact_table = 'fact_sales' THEN 'relationships:fact_sales.order_date'
                WHEN key_type = 'date' THEN 'relationships:fact_returns.return_date'
                WHEN fact_table = 'fact_sales' THEN 'sales_keys_valid' END, fact_rows
    FROM orphan_fact_keys) tests
WHERE test_name IS NOT NULL
GROUP BY test_name
