-- Raw birth dates before 1924 or after 2025-01-01.
SELECT cid, bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
