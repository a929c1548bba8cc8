SELECT country, make_date(year, 1, 1) AS ds, sum(electricity_consumption) AS y, count(*) AS n_rows
FROM annual_consumption
WHERE country IS NOT NULL AND electricity_consumption IS NOT NULL
GROUP BY country, year
