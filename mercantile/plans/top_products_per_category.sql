-- Top three products by revenue within each category, ties kept.
SELECT * FROM (
    SELECT category, product_key, product_name, total_revenue,
           rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS rank_in_category
    FROM (SELECT p.category, p.product_key, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
          FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
          GROUP BY p.category, p.product_key, p.product_name) t
) r WHERE rank_in_category <= 3
