WITH totals AS (
    SELECT country, max(year) AS last_year FROM annual_consumption
    WHERE country IS NOT NULL AND electricity_consumption IS NOT NULL GROUP BY country
), areas AS (
    SELECT area_code, max(end_time_local::DATE) AS last_day FROM load_feed WHERE consumption_mw IS NOT NULL GROUP BY area_code
)
SELECT 'month' AS freq, country AS series, h::INTEGER AS h, (make_date(last_year, 1, 1) + to_months(h::INTEGER))::DATE AS ds
FROM totals, (SELECT unnest(range(1, 13)) AS h)
UNION ALL
SELECT 'day', area_code, h::INTEGER, (last_day + h::INTEGER)::DATE FROM areas, (SELECT unnest(range(1, 31)) AS h)
