-- Mean unit price per sales line.
SELECT avg(CAST(price AS DOUBLE)) AS avg_price FROM fact_sales
