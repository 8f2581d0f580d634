-- Repeated non-NULL lookup keys of the gold joins.
SELECT lookup_name, key_value, count(*) AS row_count FROM (
    SELECT 'demographics_cid' AS lookup_name, cid AS key_value FROM silver_demographics
    UNION ALL SELECT 'locations_cid', cid FROM silver_locations
    UNION ALL SELECT 'category_id', id FROM silver_categories
    UNION ALL SELECT 'current_product_number', prd_key FROM silver_products WHERE prd_end_dt IS NULL
) t WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
