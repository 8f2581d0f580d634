-- The NOT IN form of the orphan-customer check.
SELECT sls_ord_num, sls_cust_id, sls_quantity FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)
