WITH hours AS (
    SELECT DISTINCT meter_id, date_trunc('hour', try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S')) AS hour
    FROM meter_readings
), silent AS (
    SELECT meter_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM hours WHERE hour IS NOT NULL GROUP BY meter_id
    EXCEPT SELECT meter_id, hour FROM hours
), runs AS (
    SELECT meter_id, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY meter_id ORDER BY hour) AS run FROM silent
)
SELECT meter_id, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS n_hours, count(DISTINCT hour::DATE) AS n_days
FROM runs GROUP BY meter_id, run
