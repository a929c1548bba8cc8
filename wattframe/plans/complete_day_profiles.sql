WITH parsed AS (
    SELECT meter_id, try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S') AS ts,
           CASE WHEN regexp_full_match(global_active_power, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_active_power::DOUBLE END AS global_active_power, CASE WHEN regexp_full_match(global_reactive_power, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_reactive_power::DOUBLE END AS global_reactive_power, CASE WHEN regexp_full_match(voltage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN voltage::DOUBLE END AS voltage, CASE WHEN regexp_full_match(global_intensity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_intensity::DOUBLE END AS global_intensity, CASE WHEN regexp_full_match(sub_metering_1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_1::DOUBLE END AS sub_metering_1, CASE WHEN regexp_full_match(sub_metering_2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_2::DOUBLE END AS sub_metering_2, CASE WHEN regexp_full_match(sub_metering_3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_3::DOUBLE END AS sub_metering_3,
           region, file_seq
    FROM meter_readings
    WHERE try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S') IS NOT NULL
), pmean AS (
    SELECT meter_id, avg(global_active_power) AS mp FROM parsed GROUP BY meter_id
), occupied AS (
    SELECT p.meter_id, date_trunc('hour', ts) AS hour, sum(coalesce(global_active_power, mp)) AS y, count(*) AS n_rows
    FROM parsed p JOIN pmean USING (meter_id) GROUP BY p.meter_id, date_trunc('hour', ts)
), grid AS (
    SELECT meter_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM occupied GROUP BY meter_id
), hourly AS (
    SELECT g.meter_id, g.hour, CASE WHEN o.n_rows IS NULL THEN 0.0 ELSE o.y END AS y, coalesce(o.n_rows, 0)::INTEGER AS n_rows
    FROM grid g LEFT JOIN occupied o USING (meter_id, hour)
), profiles AS (
    SELECT meter_id, hour::DATE AS day, list(y ORDER BY hour) AS profile
    FROM hourly GROUP BY meter_id, hour::DATE HAVING count(*) = 24
), rule_days AS (
    SELECT *, CASE WHEN list_position(profile, list_max(profile)) - 1 <= 5 THEN 0
                   WHEN list_position(profile, list_max(profile)) - 1 <= 12 THEN 1
                   WHEN list_position(profile, list_max(profile)) - 1 <= 17 THEN 2 ELSE 3 END AS cluster
    FROM profiles
), rule_cells AS (
    SELECT cluster, slot, avg(profile[slot]) AS v, count(*) AS n_days
    FROM rule_days, (SELECT unnest(range(1, 25)) AS slot) GROUP BY cluster, slot
), rule_profiles AS (
    SELECT cluster, list(v ORDER BY slot) AS profile, any_value(n_days) AS n_days FROM rule_cells GROUP BY cluster
)
SELECT * FROM profiles
