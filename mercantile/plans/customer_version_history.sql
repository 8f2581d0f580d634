-- One version per customer and record date over the raw table and the delta lines, each valid until the next begins.
WITH records AS (
    SELECT * EXCLUDE (file_name), 1 AS origin FROM parsed_customers JOIN extract_files USING (file_name)
    UNION ALL BY NAME
    SELECT *, 0 AS origin FROM crm_cust_info
),
versions AS (
    SELECT * FROM records WHERE cst_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY origin DESC, extracted_at DESC NULLS LAST, line_no DESC NULLS LAST,
        cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) = 1
)
SELECT cst_id, cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) - 1 AS valid_to,
       valid_to IS NULL AS is_current, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status))], 'N/A') AS cst_marital_status,
       coalesce(MAP {'M': 'Male', 'F': 'Female'}[upper(trim(cst_gndr))], 'N/A') AS cst_gndr
FROM versions
