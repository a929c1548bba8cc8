WITH base AS (SELECT *, 'x' AS payment_status FROM customer_profiles), codes AS (
    SELECT column_name, value,
           (CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name)
                 ELSE dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 END)::INTEGER AS code
    FROM (SELECT DISTINCT 'marital_status' AS column_name, marital_status AS value FROM base
          UNION SELECT DISTINCT 'tariff_plan', tariff_plan FROM base
          UNION SELECT DISTINCT 'notes', notes FROM base
          UNION SELECT DISTINCT 'payment_status', payment_status FROM base)
)
SELECT column_name, value, code FROM codes WHERE column_name <> 'payment_status'
