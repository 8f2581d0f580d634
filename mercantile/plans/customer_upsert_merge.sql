-- Newest record per customer id over the raw table and the customer delta lines, cleaned.
WITH cand AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
           0 AS from_delta, CAST(NULL AS TIMESTAMP) AS extracted_at, CAST(NULL AS BIGINT) AS line_no
    FROM crm_cust_info
    UNION ALL
    SELECT p.cst_id, p.cst_key, p.cst_firstname, p.cst_lastname, p.cst_marital_status, p.cst_gndr, p.cst_create_date,
           1, e.extracted_at, p.line_no
    FROM parsed_customers p JOIN extract_files e ON p.file_name = e.file_name
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, from_delta DESC, extracted_at DESC NULLS LAST, line_no DESC NULLS LAST,
                 cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                 cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
    FROM cand WHERE cst_id IS NOT NULL
)
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
    CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
    cst_create_date
FROM ranked WHERE rn = 1
