SELECT strftime(first_day, '%Y%m')::INT AS year_month, strftime(first_day, '%b %Y') AS month_year
FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) months(first_day)
