SELECT area_code, end_time_local AS date_time, consumption_mw AS consumption
FROM load_feed WHERE end_time_local IS NOT NULL
