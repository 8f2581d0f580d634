-- Total revenue over all sales lines.
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales
