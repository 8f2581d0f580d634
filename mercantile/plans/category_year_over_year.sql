-- Yearly sales per category against its previous present year.
WITH y AS (
    SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), l AS (SELECT *, lag(total_sales) OVER (PARTITION BY category ORDER BY order_year) AS py_sales FROM y)
SELECT category, order_year, total_sales, py_sales, total_sales - py_sales AS change,
       CAST(total_sales - py_sales AS DOUBLE) / nullif(CAST(py_sales AS DOUBLE), 0) * 100 AS pct_change
FROM l
