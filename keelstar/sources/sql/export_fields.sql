-- The fields of each table's files: usual position, kind, greatest length or value, and whether null is allowed.
FROM (VALUES
    ('fact_sales', 1, 'OrderDate', 'date', NULL, false),
    ('fact_sales', 2, 'StockDate', 'date', NULL, false),
    ('fact_sales', 3, 'OrderNumber', 'text', 20, false),
    ('fact_sales', 4, 'ProductKey', 'bigint', NULL, false),
    ('fact_sales', 5, 'CustomerKey', 'bigint', NULL, false),
    ('fact_sales', 6, 'TerritoryKey', 'bigint', NULL, false),
    ('fact_sales', 7, 'OrderLineItem', 'smallint', NULL, false),
    ('fact_sales', 8, 'OrderQuantity', 'smallint', NULL, false),
    ('fact_returns', 1, 'ReturnDate', 'date', NULL, false),
    ('fact_returns', 2, 'TerritoryKey', 'bigint', NULL, false),
    ('fact_returns', 3, 'ProductKey', 'bigint', NULL, false),
    ('fact_returns', 4, 'ReturnQuantity', 'smallint', NULL, false),
    ('dim_customer', 1, 'CustomerKey', 'bigint', NULL, false),
    ('dim_customer', 2, 'Prefix', 'text', 5, true),
    ('dim_customer', 3, 'FirstName', 'text', 50, false),
    ('dim_customer', 4, 'LastName', 'text', 50, false),
    ('dim_customer', 5, 'BirthDate', 'date', NULL, false),
    ('dim_customer', 6, 'MaritalStatus', 'text', 1, false),
    ('dim_customer', 7, 'Gender', 'text', 1, true),
    ('dim_customer', 8, 'EmailAddress', 'text', 100, false),
    ('dim_customer', 9, 'AnnualIncome', 'int', NULL, false),
    ('dim_customer', 10, 'TotalChildren', 'smallint', NULL, false),
    ('dim_customer', 11, 'EducationLevel', 'text', 30, false),
    ('dim_customer', 12, 'Occupation', 'text', 30, false),
    ('dim_customer', 13, 'HomeOwner', 'text', 1, false),
    ('dim_product', 1, 'ProductKey', 'bigint', NULL, false),
    ('dim_product', 2, 'ProductSubcategoryKey', 'bigint', NULL, false),
    ('dim_product', 3, 'ProductSKU', 'text', 20, false),
    ('dim_product', 4, 'ProductName', 'text', 100, false),
    ('dim_product', 5, 'ModelName', 'text', 100, false),
    ('dim_product', 6, 'ProductDescription', 'text', 500, false),
    ('dim_product', 7, 'ProductColor', 'text', 20, true),
    ('dim_product', 8, 'ProductSize', 'text', 5, false),
    ('dim_product', 9, 'ProductStyle', 'text', 5, false),
    ('dim_product', 10, 'ProductCost', 'cost', NULL, false),
    ('dim_product', 11, 'ProductPrice', 'price', NULL, false),
    ('dim_territory', 1, 'SalesTerritoryKey', 'bigint', NULL, false),
    ('dim_territory', 2, 'Region', 'text', 50, false),
    ('dim_territory', 3, 'Country', 'text', 50, false),
    ('dim_territory', 4, 'Continent', 'text', 20, false)
) fields(target_table, usual_position, field_name, kind, max_length, may_be_null)
