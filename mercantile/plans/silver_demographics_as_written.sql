-- ERP demographics as the older rules leave them: gender passes through raw.
SELECT regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       gen
FROM erp_cust_az12
