-- Customers per gender, largest first.
SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender ORDER BY total_customers DESC
