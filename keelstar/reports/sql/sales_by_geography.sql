-- uses: wide_sales
SELECT ['territory', 'country', NULL, 'continent'][grouping(country, territory_key) + 1] AS grain,
       continent, country, territory_key, latitude, longitude, count(DISTINCT order_number) AS total_orders,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_profit), 0) AS profit
FROM (SELECT s.* REPLACE (coalesce(continent, 'Unknown') AS continent, coalesce(country, 'Unknown') AS country), latitude, longitude
      FROM wide_sales s LEFT JOIN territory_coordinates c ON c.territory_key = s.territory_key AND region_name IS NOT NULL)
GROUP BY GROUPING SETS ((continent), (continent, country), (continent, country, territory_key, latitude, longitude))
