-- uses: nightly_sales, nightly_returns, nightly_sightings
SELECT 'fact_sales' AS target_table, loaded_at, count(*) AS loaded_rows, count(*) FILTER (is_latest) AS mart_rows
FROM nightly_sales GROUP BY loaded_at
UNION ALL
SELECT 'fact_returns', loaded_at, count(*), count(DISTINCT (return_date, territory_key, product_key)) FILTER (is_latest)
FROM nightly_returns GROUP BY loaded_at
UNION ALL
SELECT 'dim_' || dimension_name, loaded_at, sum(copies)::BIGINT, count(*) FILTER (opens) FROM nightly_sightings GROUP BY ALL
