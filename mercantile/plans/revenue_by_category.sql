-- Revenue per category starting from the products.
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM dim_products p LEFT JOIN fact_sales f ON p.product_key = f.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST
