-- Total units over all sales lines.
SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales
