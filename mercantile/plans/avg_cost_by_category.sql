-- Mean product cost per category, highest first.
SELECT category, avg(CAST(cost AS DOUBLE)) AS average_cost FROM dim_products GROUP BY category ORDER BY average_cost DESC
