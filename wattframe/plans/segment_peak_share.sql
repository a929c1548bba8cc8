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
), system AS (
    SELECT hour, sum(kwh) AS system_kwh FROM energy GROUP BY hour
), peaks AS (
    SELECT date_trunc('month', hour)::DATE AS month, hour AS peak_hour, system_kwh FROM system
    QUALIFY row_number() OVER (PARTITION BY date_trunc('month', hour) ORDER BY system_kwh DESC, hour) = 1
), med AS (
    SELECT quantile_cont(average_daily_consumption, 0.5) AS mc, quantile_cont(area, 0.5) AS ma FROM customer_profiles
), owned AS (
    SELECT DISTINCT meter_id, CASE WHEN area <= ma AND average_daily_consumption <= mc THEN 'Cluster 1: Small house, low consumption'
                WHEN area <= ma AND average_daily_consumption > mc THEN 'Cluster 2: Small house, high consumption'
                WHEN area > ma AND average_daily_consumption <= mc THEN 'Cluster 3: Large house, low consumption'
                ELSE 'Cluster 4: Large house, high consumption' END AS segment
    FROM customer_profiles JOIN meters USING (user_id), med
)
SELECT month, coalesce(segment, 'No segment') AS segment, peak_hour, system_kwh, sum(kwh) AS segment_kwh,
       CASE WHEN system_kwh <> 0 THEN sum(kwh) / system_kwh END AS share, count(*) AS n_meters
FROM peaks JOIN energy ON hour = peak_hour LEFT JOIN owned USING (meter_id)
GROUP BY month, coalesce(segment, 'No segment'), peak_hour, system_kwh
