-- Raw sales lines whose product key matches no cleaned product number.
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_quantity FROM crm_sales_details s
WHERE s.sls_prd_key IS NULL OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)
