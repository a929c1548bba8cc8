WITH parsed AS (
    SELECT meter_id, try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S') AS ts,
           CASE WHEN regexp_full_match(global_active_power, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_active_power::DOUBLE END AS global_active_power, CASE WHEN regexp_full_match(global_reactive_power, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_reactive_power::DOUBLE END AS global_reactive_power, CASE WHEN regexp_full_match(voltage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN voltage::DOUBLE END AS voltage, CASE WHEN regexp_full_match(global_intensity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_intensity::DOUBLE END AS global_intensity, CASE WHEN regexp_full_match(sub_metering_1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_1::DOUBLE END AS sub_metering_1, CASE WHEN regexp_full_match(sub_metering_2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_2::DOUBLE END AS sub_metering_2, CASE WHEN regexp_full_match(sub_metering_3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_3::DOUBLE END AS sub_metering_3,
           region, file_seq
    FROM meter_readings
    WHERE try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S') IS NOT NULL
), smean AS (
    SELECT meter_id, avg(sub_metering_1) AS a1, avg(sub_metering_2) AS a2, avg(sub_metering_3) AS a3
    FROM parsed GROUP BY meter_id
), occupied AS (
    SELECT p.meter_id, date_trunc('hour', ts) AS hour,
           avg(coalesce(sub_metering_1, a1)) AS m1, avg(coalesce(sub_metering_2, a2)) AS m2,
           avg(coalesce(sub_metering_3, a3)) AS m3
    FROM parsed p JOIN smean USING (meter_id) GROUP BY p.meter_id, date_trunc('hour', ts)
), region_counts AS (
    SELECT meter_id, date_trunc('hour', ts) AS hour, region, count(*) AS c
    FROM parsed WHERE region IS NOT NULL GROUP BY meter_id, date_trunc('hour', ts), region
), region_mode AS (
    SELECT meter_id, hour, region FROM (
        SELECT *, row_number() OVER (PARTITION BY meter_id, hour ORDER BY c DESC, region COLLATE "C") AS r FROM region_counts)
    WHERE r = 1
), grid AS (
    SELECT meter_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM occupied GROUP BY meter_id
), hourly AS (
    SELECT g.meter_id, g.hour, o.m1, o.m2, o.m3, coalesce(rm.region, 'Jawa') AS region
    FROM grid g LEFT JOIN occupied o USING (meter_id, hour) LEFT JOIN region_mode rm USING (meter_id, hour)
), day_region AS (
    SELECT meter_id, day, region FROM (
        SELECT meter_id, hour::DATE AS day, region, count(*) AS c,
               row_number() OVER (PARTITION BY meter_id, hour::DATE ORDER BY count(*) DESC, region COLLATE "C") AS r
        FROM hourly GROUP BY meter_id, hour::DATE, region)
    WHERE r = 1
), day_sums AS (
    SELECT meter_id, hour::DATE AS day, coalesce(sum(m1), 0.0) AS s1, coalesce(sum(m2), 0.0) AS s2,
           coalesce(sum(m3), 0.0) AS s3
    FROM hourly GROUP BY meter_id, hour::DATE
), slots AS (
    SELECT d.meter_id, d.day, s.slot,
           coalesce(CASE WHEN s.slot < 24 THEN h.m1 WHEN s.slot < 48 THEN h.m2 ELSE h.m3 END, 0.0) AS v
    FROM day_sums d CROSS JOIN (SELECT unnest(range(0, 72)) AS slot) s
    LEFT JOIN hourly h ON h.meter_id = d.meter_id AND h.hour = d.day + to_hours((s.slot % 24)::INTEGER)
), days AS (
    SELECT d.meter_id, d.day, p.profile, d.s1, d.s2, d.s3, r.region,
           CASE WHEN list_position(p.profile[49:72], list_max(p.profile[49:72])) - 1 <= 5 THEN 0
                WHEN list_position(p.profile[49:72], list_max(p.profile[49:72])) - 1 <= 12 THEN 1
                WHEN list_position(p.profile[49:72], list_max(p.profile[49:72])) - 1 <= 17 THEN 2 ELSE 3 END AS cluster
    FROM day_sums d
    JOIN (SELECT meter_id, day, list(v ORDER BY slot) AS profile FROM slots GROUP BY meter_id, day) p USING (meter_id, day)
    JOIN day_region r USING (meter_id, day)
), cells AS (
    SELECT cluster, slot, avg(profile[slot + 1]) AS v, count(*) AS n_days
    FROM days, (SELECT unnest(range(0, 72)) AS slot) GROUP BY cluster, slot
), cmeans AS (
    SELECT cluster, list(v ORDER BY slot) AS profile, any_value(n_days) AS n_days,
           list_sum(list(v ORDER BY slot)) AS total
    FROM cells GROUP BY cluster
), clabels AS (
    SELECT cluster, profile, n_days, total,
           (list_position(profile[49:72], list_max(profile[49:72])) - 1)::INTEGER AS peak_hour_3,
           CASE WHEN total < 50 THEN 'Low Overall Consumption'
                WHEN total > 200 THEN 'High Overall Consumption'
                WHEN list_position(profile[49:72], list_max(profile[49:72])) - 1 >= 18
                  OR list_position(profile[49:72], list_max(profile[49:72])) - 1 <= 6 THEN 'Evening/Night Peak'
                ELSE 'Daytime Peak' END AS label
    FROM cmeans
), dominant AS (
    SELECT region, cluster AS dominant_cluster, data_points FROM (
        SELECT region, cluster, count(*) AS c, sum(count(*)) OVER (PARTITION BY region) AS data_points,
               row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, cluster) AS r
        FROM days GROUP BY region, cluster)
    WHERE r = 1
)
SELECT cluster, label, n_days, total,
       (list_position(list_transform(range(1, 25), lambda i: profile[i] + profile[i + 24] + profile[i + 48]),
                      list_max(list_transform(range(1, 25), lambda i: profile[i] + profile[i + 24] + profile[i + 48]))) - 1)::INTEGER AS peak_hour
FROM clabels
