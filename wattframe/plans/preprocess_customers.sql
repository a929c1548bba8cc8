WITH base AS (
    SELECT *,
           year(customer_since)::INTEGER AS customer_year,
           floor(date_diff('second', customer_since, TIMESTAMP '2025-01-01 00:00:00') / 86400)::BIGINT AS days_as_customer,
           CASE WHEN average_days_to_bill_payment < 0 THEN 'Late' ELSE 'OnTime' END AS payment_status
    FROM customer_profiles
), codes AS (
    SELECT column_name, value,
           (CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name)
                 ELSE dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 END)::INTEGER AS code
    FROM (SELECT DISTINCT 'marital_status' AS column_name, marital_status AS value FROM base
          UNION SELECT DISTINCT 'tariff_plan', tariff_plan FROM base
          UNION SELECT DISTINCT 'notes', notes FROM base
          UNION SELECT DISTINCT 'payment_status', payment_status FROM base)
), med AS (
    SELECT quantile_cont(average_daily_consumption::DOUBLE, 0.5) AS m1, quantile_cont(area::DOUBLE, 0.5) AS m2,
           quantile_cont(average_days_to_bill_payment::DOUBLE, 0.5) AS m3, quantile_cont(age::DOUBLE, 0.5) AS m4,
           quantile_cont(customer_year::DOUBLE, 0.5) AS m5, quantile_cont(days_as_customer::DOUBLE, 0.5) AS m6
    FROM base
)
SELECT b.user_id, b.customer_year, b.days_as_customer, b.payment_status,
       (SELECT code FROM codes WHERE column_name = 'marital_status' AND value IS NOT DISTINCT FROM b.marital_status) AS marital_status_encoded,
       (SELECT code FROM codes WHERE column_name = 'tariff_plan' AND value IS NOT DISTINCT FROM b.tariff_plan) AS tariff_plan_encoded,
       (SELECT code FROM codes WHERE column_name = 'notes' AND value IS NOT DISTINCT FROM b.notes) AS notes_encoded,
       (SELECT code FROM codes WHERE column_name = 'payment_status' AND value IS NOT DISTINCT FROM b.payment_status) AS payment_status_encoded,
       coalesce(b.average_daily_consumption::DOUBLE, m1) AS average_daily_consumption_imputed,
       coalesce(b.area::DOUBLE, m2) AS area_imputed,
       coalesce(b.average_days_to_bill_payment::DOUBLE, m3) AS average_days_to_bill_payment_imputed,
       coalesce(b.age::DOUBLE, m4) AS age_imputed,
       coalesce(b.customer_year::DOUBLE, m5) AS customer_year_imputed,
       coalesce(b.days_as_customer::DOUBLE, m6) AS days_as_customer_imputed
FROM base b, med
