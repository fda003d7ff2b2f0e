-- uses: wide_sales
SELECT product_key, adjustment_pct, sum(line_profit) AS profit,
       sum(line_profit::DECIMAL(30, 4) * factor)::DECIMAL(38, 6) AS adjusted_profit,
       sum(order_quantity * (product_price * factor - product_cost))::DECIMAL(38, 4) AS repriced_profit
FROM (SELECT *, (1 + adjustment_pct * 0.01)::DECIMAL(4, 2) AS factor
      FROM (SELECT *, unnest([-20, -10, 0, 10, 20]) AS adjustment_pct FROM wide_sales WHERE product_price IS NOT NULL))
GROUP BY ALL
