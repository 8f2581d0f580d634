-- Products on at least 1% of all sales lines, with their exact line counts.
SELECT sls_prd_key AS product_number, CAST(count(*) AS DOUBLE) AS approx_lines FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL GROUP BY sls_prd_key
HAVING count(*) * 100 >= (SELECT count(*) FROM crm_sales_details)
