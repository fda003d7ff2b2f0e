-- uses: wide_sales
WITH yearly AS (
    SELECT territory_key, calendar_year, t.region_name, coalesce(sum(line_revenue), 0) AS revenue
    FROM (SELECT *, unnest(range(2020, 2027))::INT AS calendar_year FROM territories) t
    LEFT JOIN wide_sales USING (territory_key, calendar_year)
    GROUP BY ALL),
compared AS (
    SELECT *, lag(revenue) OVER (PARTITION BY territory_key ORDER BY calendar_year) AS prior_revenue,
           if(prior_revenue > 0, ((revenue - prior_revenue) * 100)::BIGINT / (prior_revenue * 100)::BIGINT, NULL) AS growth
    FROM yearly)
SELECT *, if(growth IS NULL, NULL,
             row_number() OVER (PARTITION BY calendar_year ORDER BY growth DESC NULLS LAST, territory_key))::INT AS growth_rank
FROM compared WHERE calendar_year > 2020
