-- Order lines and distinct orders.
SELECT count(order_number) AS total_orders, count(DISTINCT order_number) AS total_distinct_orders FROM fact_sales
