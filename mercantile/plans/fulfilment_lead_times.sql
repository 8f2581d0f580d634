-- Monthly shipping performance.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
       avg(CAST(shipping_date - order_date AS DOUBLE)) AS avg_ship_days, CAST(max(shipping_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE shipping_date - order_date < 0) AS shipped_before_order,
       count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < shipping_date) AS shipped_after_due
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1
