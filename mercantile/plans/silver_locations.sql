-- ERP locations: hyphens removed from the customer number, country mapped to one spelling.
SELECT
    replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL OR regexp_replace(upper(replace(cntry, chr(13), '')), '[^A-Z]', '', 'g') = '' THEN 'N/A'
         WHEN regexp_replace(upper(replace(cntry, chr(13), '')), '[^A-Z]', '', 'g') = 'DE' THEN 'Germany'
         WHEN regexp_replace(upper(replace(cntry, chr(13), '')), '[^A-Z]', '', 'g') IN ('US', 'USA') THEN 'United States'
         WHEN trim(replace(cntry, chr(13), '')) ILIKE '%germany%' THEN 'Germany'
         WHEN trim(replace(cntry, chr(13), '')) ILIKE '%states%' THEN 'United States'
         ELSE trim(replace(cntry, chr(13), '')) END AS cntry
FROM erp_loc_a101
