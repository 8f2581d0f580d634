-- One row per order number.
SELECT order_number, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS order_date, min(customer_key) AS customer_key, count(DISTINCT customer_key) AS customer_count
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number
