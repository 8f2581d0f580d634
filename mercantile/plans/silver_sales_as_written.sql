-- The older sales repair: a line is recomputed when inconsistent, otherwise its price is stored
-- as the amount; the price rule reads the raw amount.
SELECT
    sls_ord_num,
    sls_prd_key,
    sls_cust_id,
    CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
              OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
         THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
         ELSE sls_price END AS sls_sales,
    sls_quantity,
    CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
              OR (sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_quantity <> 0
                  AND CAST(sls_price AS BIGINT) * abs(CAST(sls_quantity AS BIGINT)) <> sls_sales)
         THEN round(CAST(sls_sales AS DECIMAL(20, 0)) / CAST(nullif(sls_quantity, 0) AS DECIMAL(20, 0)))
         ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details
