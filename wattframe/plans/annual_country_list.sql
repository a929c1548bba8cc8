SELECT country, (row_number() OVER (ORDER BY country COLLATE "C"))::INTEGER AS ordinal
FROM (SELECT DISTINCT country FROM annual_consumption
      WHERE country IS NOT NULL AND electricity_consumption IS NOT NULL)
