-- ERP rows whose customer number finds a CRM customer, exactly and ignoring case and spaces.
WITH src AS (
    SELECT 'demographics' AS source, cid FROM silver_demographics
    UNION ALL SELECT 'locations', cid FROM silver_locations
)
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = src.cid)) AS exact_matches,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_customers c
                                      WHERE replace(upper(c.cst_key), ' ', '') = replace(upper(src.cid), ' ', ''))) AS loose_matches,
       count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_customers c
                                      WHERE replace(upper(c.cst_key), ' ', '') = replace(upper(src.cid), ' ', ''))) AS unmatched
FROM src GROUP BY source
