-- One profile row per buying customer.
WITH a AS (
    SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
), b AS (
    SELECT c.customer_key, c.customer_number, c.first_name, c.last_name, c.country, a.first_order_date, a.last_order_date,
           CAST(12 * (year(a.last_order_date) - year(a.first_order_date)) + month(a.last_order_date) - month(a.first_order_date) AS INTEGER) AS lifespan_months,
           a.total_orders, a.total_sales, a.total_quantity,
           CAST(a.total_sales AS DOUBLE) / nullif(CAST(a.total_orders AS DOUBLE), 0) AS avg_order_value,
           CAST(12 * (2025 - year(a.last_order_date)) + 1 - month(a.last_order_date) AS INTEGER) AS recency_months
    FROM dim_customers c JOIN a ON c.customer_key = a.customer_key
)
SELECT *, CASE WHEN lifespan_months >= 12 AND total_sales > 5000 THEN 'VIP'
               WHEN lifespan_months >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS segment
FROM b
