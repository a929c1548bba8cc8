WITH med AS (
    SELECT quantile_cont(average_daily_consumption, 0.5) AS mc, quantile_cont(area, 0.5) AS ma
    FROM customer_profiles
), seg AS (
    SELECT c.*, med.mc AS median_consumption, med.ma AS median_area,
           CASE WHEN area <= ma AND average_daily_consumption <= mc THEN 'Cluster 1: Small house, low consumption'
                WHEN area <= ma AND average_daily_consumption > mc THEN 'Cluster 2: Small house, high consumption'
                WHEN area > ma AND average_daily_consumption <= mc THEN 'Cluster 3: Large house, low consumption'
                ELSE 'Cluster 4: Large house, high consumption' END AS segment,
           CASE WHEN average_days_to_bill_payment < 0 THEN 'Late' ELSE 'OnTime' END AS payment_status
    FROM customer_profiles c, med
)
SELECT user_id, average_daily_consumption, area, median_consumption, median_area, segment AS cluster_label FROM seg
