WITH parsed AS (
    SELECT meter_id, file_seq, try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S') AS ts,
           CASE WHEN regexp_full_match(global_active_power, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_active_power::DOUBLE END AS power
    FROM meter_readings
), standing AS (
    SELECT meter_id, ts, power FROM parsed WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY file_seq DESC, power DESC NULLS LAST) = 1
), energy AS (
    SELECT meter_id, date_trunc('hour', ts) AS hour, avg(power) AS kwh
    FROM standing GROUP BY ALL HAVING avg(power) IS NOT NULL
), days AS (
    SELECT meter_id, hour::DATE AS day, sum(kwh) AS kwh FROM energy GROUP BY ALL HAVING count(*) = 24
), per_meter AS (
    SELECT meter_id, avg(kwh) AS daily, count(*) AS n_days FROM days GROUP BY meter_id
), metered AS (
    SELECT user_id, sum(daily) AS metered_daily, sum(n_days)::BIGINT AS n_days
    FROM per_meter JOIN meters USING (meter_id) WHERE user_id IS NOT NULL GROUP BY user_id
), med AS (
    SELECT quantile_cont(average_daily_consumption, 0.5) AS mc, quantile_cont(area, 0.5) AS ma FROM customer_profiles
)
SELECT user_id, average_daily_consumption AS declared_daily, metered_daily,
       metered_daily - average_daily_consumption AS difference, n_days,
       CASE WHEN area <= ma AND average_daily_consumption <= mc THEN 'Cluster 1: Small house, low consumption'
                WHEN area <= ma AND average_daily_consumption > mc THEN 'Cluster 2: Small house, high consumption'
                WHEN area > ma AND average_daily_consumption <= mc THEN 'Cluster 3: Large house, low consumption'
                ELSE 'Cluster 4: Large house, high consumption' END AS declared_segment,
       CASE WHEN area <= ma AND metered_daily <= mc THEN 'Cluster 1: Small house, low consumption'
                WHEN area <= ma AND metered_daily > mc THEN 'Cluster 2: Small house, high consumption'
                WHEN area > ma AND metered_daily <= mc THEN 'Cluster 3: Large house, low consumption'
                ELSE 'Cluster 4: Large house, high consumption' END AS metered_segment
FROM customer_profiles JOIN metered USING (user_id), med
