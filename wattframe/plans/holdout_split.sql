WITH totals AS (
    SELECT country, year, sum(electricity_consumption) AS y, count(*) AS n_rows
    FROM annual_consumption
    WHERE country IS NOT NULL AND electricity_consumption IS NOT NULL
    GROUP BY country, year
), obs AS (
    SELECT country, year, y,
           lead(year) OVER (PARTITION BY country ORDER BY year) AS next_year,
           lead(y) OVER (PARTITION BY country ORDER BY year) AS next_y,
           min(year) OVER (PARTITION BY country) AS first_year,
           max(year) OVER (PARTITION BY country) AS last_year
    FROM totals
), steps AS (
    SELECT *, unnest(range(0, g)) AS i
    FROM (SELECT *, coalesce(12 * (next_year - year), 1)::BIGINT AS g FROM obs)
), monthly AS (
    SELECT country,
           (make_date(year, 1, 1) + to_months(i::INTEGER))::DATE AS ds,
           CASE WHEN i = 0 THEN y ELSE y + (next_y - y) * i / g END AS y,
           i = 0 AS is_observed,
           (12 * (year - first_year) + i)::INTEGER AS pos,
           (12 * (last_year - first_year) + 1)::INTEGER AS n
    FROM steps
)
SELECT country, ds, y, pos, CASE WHEN pos >= n - 12 THEN 'test' ELSE 'train' END AS split FROM monthly WHERE n >= 72
