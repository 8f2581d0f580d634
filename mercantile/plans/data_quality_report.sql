-- One violation count per data-quality check.
SELECT 'dq_customer_key_violations' AS check_name, count(*) AS violations FROM (
    SELECT cst_id FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL) a
UNION ALL SELECT 'dq_product_id_violations', count(*) FROM (
    SELECT prd_id FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL) b
UNION ALL SELECT 'dq_untrimmed_text', count(*) FROM (
    SELECT DISTINCT t, c, v FROM (
        SELECT 'p' AS t, 'n' AS c, prd_nm AS v FROM crm_prd_info
        UNION ALL SELECT 's', 'o', sls_ord_num FROM crm_sales_details
        UNION ALL SELECT 'g', 'c', cat FROM erp_px_cat_g1v2
        UNION ALL SELECT 'g', 's', subcat FROM erp_px_cat_g1v2) x WHERE v <> trim(v)) c
UNION ALL SELECT 'dq_product_cost', count(*) FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
UNION ALL SELECT 'dq_product_date_order', count(*) FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL SELECT 'dq_orphan_sales_products', count(*) FROM crm_sales_details s
    WHERE s.sls_prd_key IS NULL OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)
UNION ALL SELECT 'dq_orphan_sales_customers', count(*) FROM crm_sales_details s
    WHERE s.sls_cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
UNION ALL SELECT 'dq_sales_measures', count(*) FROM crm_sales_details
    WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
       OR CAST(sls_sales AS BIGINT) <> CAST(sls_price AS BIGINT) * CAST(sls_quantity AS BIGINT)
UNION ALL SELECT 'dq_birthdate_range', count(*) FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
UNION ALL SELECT 'dq_lookup_key_uniqueness', count(*) FROM (
    SELECT l, k FROM (
        SELECT 'd' AS l, cid AS k FROM silver_demographics
        UNION ALL SELECT 'l', cid FROM silver_locations
        UNION ALL SELECT 'c', id FROM silver_categories
        UNION ALL SELECT 'p', prd_key FROM silver_products WHERE prd_end_dt IS NULL) y
    WHERE k IS NOT NULL GROUP BY l, k HAVING count(*) > 1) d
