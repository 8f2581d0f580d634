-- The older customer dimension: raw ERP gender and country spellings, 'NA' as the gender fallback.
WITH d AS (
    SELECT regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate, gen
    FROM erp_cust_az12
), l AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN cntry ILIKE '%germany%' THEN 'Germany' WHEN cntry ILIKE '%states%' THEN 'United States' ELSE cntry END AS cntry
    FROM erp_loc_a101
)
SELECT row_number() OVER (ORDER BY c.cst_id) AS customer_key, c.cst_id AS customer_id, c.cst_key AS customer_number,
       c.cst_firstname AS first_name, c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'N/A' THEN c.cst_gndr ELSE coalesce(d.gen, 'NA') END AS gender,
       d.bdate AS birthdate, c.cst_create_date AS create_date
FROM silver_customers c LEFT JOIN d ON c.cst_key = d.cid LEFT JOIN l ON c.cst_key = l.cid
