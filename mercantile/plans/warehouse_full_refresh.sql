-- Row counts of the six silver and three gold tables of one refresh.
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
