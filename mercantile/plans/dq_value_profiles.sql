-- Rows per raw value of ERP gender and maintenance flag.
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value, count(*) AS row_count FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*) FROM erp_px_cat_g1v2 GROUP BY maintenance
