-- uses: wide_sales, product_sightings
WITH observed AS (
    SELECT m.product_key, category_name, ln(units) AS y, ln(product_price) AS x
    FROM (SELECT product_key, coalesce(category_name, 'Unknown') AS category_name,
                 date_trunc('month', order_date)::DATE AS first_day, sum(order_quantity) AS units
          FROM wide_sales WHERE calendar_year BETWEEN 2020 AND 2026 GROUP BY ALL) m
    ASOF JOIN (SELECT product_key, loaded_at::DATE AS load_date, arg_max(product_price, loaded_at) AS product_price
               FROM product_sightings GROUP BY ALL) p ON m.product_key = p.product_key AND first_day >= load_date
    WHERE units > 0 AND product_price > 0)
SELECT category_name, count(*) AS observations, count(DISTINCT product_key) AS product_count,
       if(bool_or(varies), sum(dx * dy) / sum(dx * dx), NULL) AS elasticity
FROM (SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, x > min(x) OVER w AS varies
      FROM observed WINDOW w AS (PARTITION BY product_key))
GROUP BY ALL
