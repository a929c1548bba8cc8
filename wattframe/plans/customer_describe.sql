SELECT 'user_id' AS column_name, count(user_id) AS count, avg(user_id::DOUBLE) AS mean, stddev_samp(user_id::DOUBLE) AS std,
       min(user_id)::DOUBLE AS min, quantile_cont(user_id::DOUBLE, 0.25) AS p25, quantile_cont(user_id::DOUBLE, 0.5) AS p50,
       quantile_cont(user_id::DOUBLE, 0.75) AS p75, max(user_id)::DOUBLE AS max
FROM customer_profiles
UNION ALL
SELECT 'average_daily_consumption' AS column_name, count(average_daily_consumption) AS count, avg(average_daily_consumption::DOUBLE) AS mean, stddev_samp(average_daily_consumption::DOUBLE) AS std,
       min(average_daily_consumption)::DOUBLE AS min, quantile_cont(average_daily_consumption::DOUBLE, 0.25) AS p25, quantile_cont(average_daily_consumption::DOUBLE, 0.5) AS p50,
       quantile_cont(average_daily_consumption::DOUBLE, 0.75) AS p75, max(average_daily_consumption)::DOUBLE AS max
FROM customer_profiles
UNION ALL
SELECT 'area' AS column_name, count(area) AS count, avg(area::DOUBLE) AS mean, stddev_samp(area::DOUBLE) AS std,
       min(area)::DOUBLE AS min, quantile_cont(area::DOUBLE, 0.25) AS p25, quantile_cont(area::DOUBLE, 0.5) AS p50,
       quantile_cont(area::DOUBLE, 0.75) AS p75, max(area)::DOUBLE AS max
FROM customer_profiles
UNION ALL
SELECT 'average_days_to_bill_payment' AS column_name, count(average_days_to_bill_payment) AS count, avg(average_days_to_bill_payment::DOUBLE) AS mean, stddev_samp(average_days_to_bill_payment::DOUBLE) AS std,
       min(average_days_to_bill_payment)::DOUBLE AS min, quantile_cont(average_days_to_bill_payment::DOUBLE, 0.25) AS p25, quantile_cont(average_days_to_bill_payment::DOUBLE, 0.5) AS p50,
       quantile_cont(average_days_to_bill_payment::DOUBLE, 0.75) AS p75, max(average_days_to_bill_payment)::DOUBLE AS max
FROM customer_profiles
UNION ALL
SELECT 'age' AS column_name, count(age) AS count, avg(age::DOUBLE) AS mean, stddev_samp(age::DOUBLE) AS std,
       min(age)::DOUBLE AS min, quantile_cont(age::DOUBLE, 0.25) AS p25, quantile_cont(age::DOUBLE, 0.5) AS p50,
       quantile_cont(age::DOUBLE, 0.75) AS p75, max(age)::DOUBLE AS max
FROM customer_profiles
