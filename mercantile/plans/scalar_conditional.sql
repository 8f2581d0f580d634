-- Conditional functions on every raw customer row.
SELECT cst_id,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS marital_status,
       coalesce(cst_gndr, 'unknown') AS gender_or_unknown,
       nullif(trim(cst_firstname), '') AS first_name_or_null,
       cst_create_date BETWEEN DATE '2016-01-01' AND DATE '2019-12-31' AS created_in_range,
       upper(trim(cst_marital_status)) IN ('S', 'M') AS known_status,
       CAST(cst_id AS VARCHAR) AS id_text
FROM crm_cust_info
