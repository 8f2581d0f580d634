-- ERP demographics: one leading NAS removed (any case), future birth dates nulled, gender normalized.
SELECT
    regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid,
    CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
    CASE regexp_replace(upper(gen), '[^A-Z]', '', 'g')
         WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
         ELSE 'N/A' END AS gen
FROM erp_cust_az12
