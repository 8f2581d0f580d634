-- The product version history over the raw table plus the product delta lines.
WITH allp AS (
    SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info
    UNION ALL
    SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM parsed_products
)
SELECT
    prd_id,
    replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
    substring(prd_key, 7) AS prd_key,
    prd_nm,
    CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
    CASE upper(trim(prd_line)) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring'
         WHEN 'S' THEN 'Other Sales' ELSE 'N/A' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM allp
