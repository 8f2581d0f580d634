-- Distinct customers on some sales line.
SELECT count(DISTINCT customer_key) AS customers_with_orders FROM fact_sales
