-- ERP categories with the maintenance flag reduced to Yes or No.
SELECT id, cat, subcat, CASE WHEN maintenance ILIKE '%no%' THEN 'No' ELSE 'Yes' END AS maintenance
FROM erp_px_cat_g1v2
