-- Every accepted sales delta line, cleaned like the silver sales table, with its lineage.
SELECT file_name, line_no, sls_ord_num, sls_prd_key, sls_cust_id,
    CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_price IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price <> 0
              THEN abs(CAST(sls_price AS BIGINT)) * sls_quantity
         WHEN sls_sales > 0 THEN CAST(sls_sales AS BIGINT) END AS sls_sales,
    sls_quantity,
    CAST(CASE WHEN sls_price IS NOT NULL AND sls_price <> 0 THEN abs(CAST(sls_price AS BIGINT))
              WHEN sls_sales > 0 AND sls_quantity IS NOT NULL AND sls_quantity <> 0
              THEN (2 * CAST(sls_sales AS BIGINT) + abs(CAST(sls_quantity AS BIGINT))) // (2 * abs(CAST(sls_quantity AS BIGINT)))
         END AS INTEGER) AS sls_price
FROM parsed_sales
