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
), gated AS (
    SELECT *, n - 12 AS nt FROM monthly WHERE n >= 72
), prep AS (
    SELECT *,
           pos < nt AS train,
           least(nt, 60) AS span,
           floor(least(nt, 60) / 12)::INTEGER AS nb,
           pos - (nt - 1) / 2.0 AS u
    FROM gated
), stats AS (
    SELECT country, any_value(nt) AS nt, any_value(nb) AS nb,
           max(ds) FILTER (WHERE train) AS last_ds,
           max_by(y, pos) FILTER (WHERE train) AS L,
           regr_slope(y, pos::DOUBLE) FILTER (WHERE train) AS b,
           avg(y) FILTER (WHERE train) AS mean_y,
           regr_slope(y, u) FILTER (WHERE train) AS slope_u,
           regr_slope(y, u * u - (nt * nt - 1) / 12.0) FILTER (WHERE train) AS slope_v,
           list(y ORDER BY pos) FILTER (WHERE train AND pos >= nt - 12) AS z,
           list(y ORDER BY pos) FILTER (WHERE pos >= nt AND pos < nt + 12) AS actual,
           sum(y) FILTER (WHERE train AND pos >= nt - span AND floor((pos - (nt - span)) / 12) = 0) AS first_block,
           sum(y) FILTER (WHERE train AND pos >= nt - span AND floor((pos - (nt - span)) / 12) = nb - 1) AS last_block
    FROM prep GROUP BY country
), model_in AS (
    SELECT *,
           list_sum(z) AS last_total,
           CASE WHEN nb < 2 THEN 0.0 ELSE (last_block - first_block) / (nb - 1) END AS growth,
           list_sum(z) / len(z) AS zmean
    FROM stats
), fc AS (
    SELECT country, h, (last_ds + to_months(h::INTEGER))::DATE AS ds,
           actual[h] AS y,
           CASE WHEN len(z) = 12 THEN z[((h - 1) % 12) + 1] - zmean ELSE 0.0 END AS s,
           L + b * h AS trend,
           mean_y + coalesce(slope_u, 0.0) * (nt - 1 + h - (nt - 1) / 2.0)
             + coalesce(slope_v, 0.0) * ((nt - 1 + h - (nt - 1) / 2.0) * (nt - 1 + h - (nt - 1) / 2.0) - (nt * nt - 1) / 12.0) AS quad,
           last_total / 12 + (L - last_total / 12) * pow(0.9, h) AS mean_rev,
           CASE WHEN last_total <> 0 THEN (last_total + growth) * (CASE WHEN len(z) = 12 THEN z[h] / last_total ELSE 1.0 / 12 END) END AS growth_fc,
           L AS last_value
    FROM model_in, (SELECT unnest(range(1, 13)) AS h)
), fc_rows AS (
    SELECT country, 'trend_seasonal' AS model, h::INTEGER AS h, ds, y, trend + 0.5 * s AS yhat FROM fc
    UNION ALL SELECT country, 'quadratic_seasonal', h::INTEGER, ds, y, quad + s FROM fc
    UNION ALL SELECT country, 'mean_reversion', h::INTEGER, ds, y, mean_rev FROM fc
    UNION ALL SELECT country, 'yearly_growth', h::INTEGER, ds, y, growth_fc FROM fc
)
SELECT * FROM fc_rows
