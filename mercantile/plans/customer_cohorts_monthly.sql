-- Customers of each first-order month active in each later month.
WITH act AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), coh AS (SELECT customer_key, min(m) AS cohort_month FROM act GROUP BY customer_key),
cells AS (
    SELECT coh.cohort_month, CAST(12 * (year(act.m) - year(coh.cohort_month)) + month(act.m) - month(coh.cohort_month) AS INTEGER) AS months_since,
           count(DISTINCT act.customer_key) AS active_customers
    FROM act JOIN coh ON act.customer_key = coh.customer_key GROUP BY 1, 2
)
SELECT cells.*, s.cohort_size FROM cells JOIN (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1) s
ON cells.cohort_month = s.cohort_month
