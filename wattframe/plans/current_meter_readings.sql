WITH parsed AS (
    SELECT meter_id, try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S') AS ts,
           CASE WHEN regexp_full_match(global_active_power, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_active_power::DOUBLE END AS global_active_power, CASE WHEN regexp_full_match(global_reactive_power, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_reactive_power::DOUBLE END AS global_reactive_power, CASE WHEN regexp_full_match(voltage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN voltage::DOUBLE END AS voltage, CASE WHEN regexp_full_match(global_intensity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN global_intensity::DOUBLE END AS global_intensity, CASE WHEN regexp_full_match(sub_metering_1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_1::DOUBLE END AS sub_metering_1, CASE WHEN regexp_full_match(sub_metering_2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_2::DOUBLE END AS sub_metering_2, CASE WHEN regexp_full_match(sub_metering_3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN sub_metering_3::DOUBLE END AS sub_metering_3,
           region, file_seq
    FROM meter_readings
    WHERE try_strptime(read_date || ' ' || read_time, '%d/%m/%Y %H:%M:%S') IS NOT NULL
)
SELECT * FROM parsed
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY file_seq DESC, global_active_power DESC NULLS LAST, global_reactive_power DESC NULLS LAST, voltage DESC NULLS LAST, global_intensity DESC NULLS LAST, sub_metering_1 DESC NULLS LAST, sub_metering_2 DESC NULLS LAST, sub_metering_3 DESC NULLS LAST, region DESC NULLS LAST) = 1
