-- uses: wide_facts
SELECT d::DATE AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS calendar_year,
       quarter(d)::SMALLINT AS quarter_number, 'Q' || quarter(d) AS quarter_name, month(d)::SMALLINT AS month_number,
       strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short, strftime(d, '%V')::SMALLINT AS week_number,
       isodow(d)::SMALLINT AS day_of_week, strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_short,
       isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday, strftime(d, '%b %Y') AS month_year,
       strftime(d, '%Y%m')::INT AS year_month, count(DISTINCT order_number) AS total_orders,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(return_quantity), 0)::BIGINT AS total_returns
FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) days(d)
LEFT JOIN wide_facts ON coalesce(order_date, return_date) = d
GROUP BY d
