WITH days AS (
    SELECT area_code, end_time_local::DATE AS ds, avg(consumption_mw) AS y, count(consumption_mw)::INTEGER AS n_hours
    FROM load_feed WHERE end_time_local IS NOT NULL GROUP BY area_code, end_time_local::DATE
), bounds AS (
    SELECT area_code, min(ds) AS first_day, max(ds) AS last_day FROM days GROUP BY area_code
), grid AS (
    SELECT area_code, first_day, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS ds FROM bounds
), daily AS (
    SELECT g.area_code, g.ds, d.y, coalesce(d.n_hours, 0)::INTEGER AS n_hours,
           (g.ds - g.first_day)::INTEGER AS pos, (g.last_day - g.first_day + 1)::INTEGER AS n
    FROM grid g LEFT JOIN days d USING (area_code, ds)
), split AS (
    SELECT *, floor(n * 0.8)::INTEGER AS n_train,
           CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM daily
), scaled AS (
    SELECT *, min(y) FILTER (WHERE split = 'train') OVER (PARTITION BY area_code) AS lo,
              max(y) FILTER (WHERE split = 'train') OVER (PARTITION BY area_code) AS hi
    FROM split
), fcst AS (
    SELECT l.area_code, h::INTEGER AS h, (l.last_day + h::INTEGER)::DATE AS ds,
           (SELECT y FROM daily d WHERE d.area_code = l.area_code AND d.pos = l.n - 7 + ((h - 1) % 7)) AS yhat
    FROM (SELECT DISTINCT area_code, n, (SELECT max(ds) FROM daily d2 WHERE d2.area_code = daily.area_code) AS last_day FROM daily) l,
         (SELECT unnest(range(1, 31)) AS h)
)
SELECT area_code, ds, y, n_hours FROM daily
