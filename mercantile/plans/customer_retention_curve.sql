-- Share of each monthly acquisition cohort buying again 1..12 months after its first month.
WITH act AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), coh AS (SELECT customer_key, min(m) AS cohort_month FROM act GROUP BY customer_key),
cells AS (
    SELECT coh.cohort_month, CAST(12 * (year(act.m) - year(coh.cohort_month)) + month(act.m) - month(coh.cohort_month) AS INTEGER) AS months_since,
           count(DISTINCT act.customer_key) AS active_customers
    FROM act JOIN coh ON act.customer_key = coh.customer_key GROUP BY 1, 2
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1), months AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(1, least(12, date_diff('month', cohort_month, (SELECT max(m) FROM act))))) AS months_since
    FROM sizes
)
SELECT months.cohort_month, CAST(months.months_since AS INTEGER) AS months_since, coalesce(cells.active_customers, 0) AS active_customers,
       months.cohort_size, coalesce(CAST(cells.active_customers AS DOUBLE), 0) / months.cohort_size AS retention_rate
FROM months LEFT JOIN cells ON cells.cohort_month = months.cohort_month AND cells.months_since = months.months_since
