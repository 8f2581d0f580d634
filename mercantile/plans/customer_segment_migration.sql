-- Segments of all customers at each year end, computed anew from all their sales so far, against the year end before.
WITH sales AS (SELECT customer_key AS k, order_date AS d, sales_amount AS a FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
years AS (SELECT DISTINCT year(d) AS y FROM sales),
ends AS (
    SELECT year_end, k, datediff('month', min(d), max(d)) AS months, sum(a) AS spent
    FROM (SELECT y AS year_end FROM years UNION SELECT y - 1 FROM years) JOIN sales ON year(d) <= year_end
    GROUP BY year_end, k
),
segments AS (SELECT year_end, k, CASE WHEN months < 12 OR spent IS NULL THEN 'New' WHEN spent > 5000 THEN 'VIP' ELSE 'Regular' END AS s FROM ends)
SELECT CAST(y AS INTEGER) AS order_year, b.s AS from_segment, a.s AS to_segment, count(*) AS customers
FROM years JOIN segments a ON a.year_end = y LEFT JOIN segments b ON b.year_end = y - 1 AND b.k = a.k
GROUP BY ALL
