-- Date functions on every raw sales line.
WITH d AS (
    SELECT sls_ord_num, sls_order_dt,
           CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS od,
           CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS dd
    FROM crm_sales_details
)
SELECT sls_ord_num, sls_order_dt, od AS order_date, od - 1 AS day_before_order,
       CAST(year(od) AS INTEGER) AS order_year, CAST(month(od) AS INTEGER) AS order_month,
       strftime(od, '%Y%m') AS year_month,
       CAST(12 * (year(dd) - year(od)) + month(dd) - month(od) - CASE WHEN day(dd) < day(od) THEN 1 ELSE 0 END AS INTEGER) AS completed_months_to_due,
       CAST(12 * (year(dd) - year(od)) + month(dd) - month(od) AS INTEGER) AS calendar_months_to_due,
       CAST(12 * (2025 - year(od)) + 1 - month(od) AS INTEGER) AS months_to_as_of
FROM d
