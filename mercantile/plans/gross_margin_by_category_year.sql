-- Yearly revenue, cost of goods at the time of sale and gross margin per category.
WITH r AS (
    SELECT s.sls_order_dt, s.sls_sales, s.sls_quantity, p.prd_cost, p.cat_id
    FROM silver_sales s LEFT JOIN silver_products p
      ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
    WHERE s.sls_order_dt IS NOT NULL
)
SELECT CAST(year(r.sls_order_dt) AS INTEGER) AS order_year, g.cat AS category,
       CAST(sum(r.sls_sales) AS BIGINT) AS revenue,
       CAST(sum(CAST(r.prd_cost AS BIGINT) * r.sls_quantity) AS BIGINT) AS cost_of_goods,
       CAST(sum(r.sls_sales) AS BIGINT) - CAST(sum(CAST(r.prd_cost AS BIGINT) * r.sls_quantity) AS BIGINT) AS gross_margin,
       count(*) AS lines
FROM r LEFT JOIN silver_categories g ON r.cat_id = g.id
GROUP BY 1, 2
