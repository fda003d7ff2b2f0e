-- uses: wide_returns
SELECT *, returned_value::DOUBLE / nullif(sum(returned_value) OVER (), 0) AS value_share
FROM (
    SELECT coalesce(country, 'Unknown') AS country, coalesce(category_name, 'Unknown') AS category_name,
           sum(return_quantity)::BIGINT AS total_returns,
           coalesce(sum(return_quantity * product_price), 0)::DECIMAL(38, 2) AS returned_value,
           coalesce(sum(return_quantity * (product_price - product_cost)), 0)::DECIMAL(38, 4) AS lost_profit
    FROM wide_returns GROUP BY ALL)
