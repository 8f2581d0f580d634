-- Rows per resulting value of the candidate country and maintenance rules.
SELECT 'country' AS rule_name, v AS value, count(*) AS row_count FROM (
    SELECT CASE WHEN cntry ILIKE '%germany%' THEN 'Germany' WHEN cntry ILIKE '%states%' THEN 'United States' ELSE cntry END AS v
    FROM erp_loc_a101) a GROUP BY v
UNION ALL
SELECT 'maintenance', v, count(*) FROM (
    SELECT CASE WHEN maintenance ILIKE '%no%' THEN 'No' ELSE 'Yes' END AS v FROM erp_px_cat_g1v2) b GROUP BY v
