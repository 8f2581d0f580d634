-- One profile row per sold current product.
WITH a AS (
    SELECT product_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key
)
SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost, a.first_order_date, a.last_order_date,
       CAST(12 * (year(a.last_order_date) - year(a.first_order_date)) + month(a.last_order_date) - month(a.first_order_date) AS INTEGER) AS lifespan_months,
       a.total_orders, a.total_customers, a.total_sales, a.total_quantity,
       CAST(a.total_sales AS DOUBLE) / nullif(CAST(a.total_quantity AS DOUBLE), 0) AS revenue_per_unit
FROM dim_products p JOIN a ON p.product_key = a.product_key
