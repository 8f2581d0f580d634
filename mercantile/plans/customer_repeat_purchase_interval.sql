-- Days between consecutive distinct order dates per customer with at least two of them.
WITH d AS (
    SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), g AS (
    SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d
)
SELECT customer_key, count(*) AS order_days, CAST(median(gap) AS DOUBLE) AS median_interval_days,
       avg(CAST(gap AS DOUBLE)) AS mean_interval_days, CAST(max(gap) AS INTEGER) AS max_interval_days
FROM g GROUP BY customer_key HAVING count(*) >= 2
