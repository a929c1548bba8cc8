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
)
SELECT user_id, date_trunc('month', hour)::DATE AS month, count(DISTINCT meter_id) AS n_meters, count(*) AS n_hours,
       sum(kwh) AS kwh, 0.1 * sum(kwh) AS cost
FROM energy JOIN meters USING (meter_id) WHERE user_id IS NOT NULL GROUP BY ALL
