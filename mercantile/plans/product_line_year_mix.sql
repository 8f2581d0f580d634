-- Yearly revenue, units and lines per product line, with each line's share of its year.
WITH y AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_line,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
           count(*) AS lines
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, round(CAST(total_sales AS DOUBLE) / nullif(CAST(sum(total_sales) OVER (PARTITION BY order_year) AS DOUBLE), 0) * 100, 2) AS share_of_year
FROM y
