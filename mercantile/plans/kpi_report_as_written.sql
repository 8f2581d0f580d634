-- The older KPI table: older sales repair, older customer dimension, and the
-- buying-customer count taken from the dimension.
WITH d AS (
    SELECT regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid FROM erp_cust_az12
), l AS (
    SELECT replace(cid, '-', '') AS cid FROM erp_loc_a101
), cust AS (
    SELECT row_number() OVER (ORDER BY c.cst_id) AS customer_key, c.cst_id AS customer_id
    FROM silver_customers c LEFT JOIN d ON c.cst_key = d.cid LEFT JOIN l ON c.cst_key = l.cid
), s AS (
    SELECT
        CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                  OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
             THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_price END AS sales_amount,
        sls_quantity AS quantity,
        CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                  OR (sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_quantity <> 0
                      AND CAST(sls_price AS BIGINT) * abs(CAST(sls_quantity AS BIGINT)) <> sls_sales)
             THEN round(CAST(sls_sales AS DECIMAL(20, 0)) / CAST(nullif(sls_quantity, 0) AS DECIMAL(20, 0)))
             ELSE sls_price END AS INTEGER) AS price,
        sls_ord_num AS order_number, sls_prd_key, sls_cust_id
    FROM crm_sales_details
), f AS (
    SELECT s.* FROM s
    LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
    LEFT JOIN cust c ON s.sls_cust_id = c.customer_id
)
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS DOUBLE) AS measure_value FROM f
UNION ALL SELECT 'Total Items Sold', CAST(sum(quantity) AS DOUBLE) FROM f
UNION ALL SELECT 'Average Selling Price', avg(CAST(price AS DOUBLE)) FROM f
UNION ALL SELECT 'Total No.of Orders', CAST(count(DISTINCT order_number) AS DOUBLE) FROM f
UNION ALL SELECT 'Total No.of Products', CAST(count(product_name) AS DOUBLE) FROM dim_products
UNION ALL SELECT 'Total No.of Customers', CAST(count(customer_key) AS DOUBLE) FROM cust
UNION ALL SELECT 'Total No.of Customers who placed an order', CAST(count(DISTINCT customer_key) AS DOUBLE) FROM cust
