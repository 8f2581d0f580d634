-- ERP locations as the older rules leave them: only loose spellings canonicalized.
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry ILIKE '%germany%' THEN 'Germany' WHEN cntry ILIKE '%states%' THEN 'United States' ELSE cntry END AS cntry
FROM erp_loc_a101
