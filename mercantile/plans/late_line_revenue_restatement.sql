-- Revenue per order month as reported when the month ended, and what lines extracted later added.
WITH dated AS (
    SELECT sls_order_dt AS d, sls_sales AS amount, DATE '0001-01-01' AS seen FROM silver_sales
    UNION ALL
    SELECT sls_order_dt, sls_sales, CAST(extracted_at AS DATE) FROM delta_sales JOIN extract_files USING (file_name)
)
SELECT CAST(date_trunc('month', d) AS DATE) AS order_month,
       CAST(coalesce(sum(amount) FILTER (WHERE seen <= last_day(d)), 0) AS BIGINT) AS first_reported_sales,
       count(*) FILTER (WHERE seen > last_day(d)) AS late_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE seen > last_day(d)), 0) AS BIGINT) AS late_sales,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS restated_sales,
       100.0 * late_sales / nullif(first_reported_sales, 0) AS restatement_pct
FROM dated WHERE d IS NOT NULL GROUP BY 1
