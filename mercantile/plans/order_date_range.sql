-- First and last order date and the completed months between them.
SELECT first_order_date, last_order_date,
       CAST(12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date)
            - CASE WHEN day(last_order_date) < day(first_order_date) THEN 1 ELSE 0 END AS INTEGER) AS duration_in_months
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales) t
