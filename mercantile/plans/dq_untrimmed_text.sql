-- Distinct values with leading or trailing spaces in the checked text columns.
SELECT table_name, column_name, value, count(*) AS row_count FROM (
    SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
) t WHERE value <> trim(value) GROUP BY 1, 2, 3
