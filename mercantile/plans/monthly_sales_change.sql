-- Month-over-month change in total sales.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
), l AS (SELECT *, lag(total_sales) OVER (ORDER BY order_month) AS previous_sales FROM m)
SELECT order_month, total_sales, previous_sales, total_sales - previous_sales AS change,
       CASE WHEN total_sales - previous_sales > 0 THEN 'Increase' WHEN total_sales - previous_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS change_label
FROM l ORDER BY order_month
