-- Raw sales lines whose customer id matches no cleaned customer.
SELECT s.sls_ord_num, s.sls_cust_id, s.sls_quantity FROM crm_sales_details s
WHERE s.sls_cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
