-- String functions on every raw product row.
SELECT prd_id, trim(prd_nm) AS trimmed_name, upper(trim(prd_line)) AS line_code,
       replace(substring(prd_key, 1, 5), '-', '_') AS category_id, substring(prd_key, 7) AS product_number,
       strlen(prd_key) AS key_bytes, strlen(CAST(prd_id AS VARCHAR)) AS id_digits,
       prd_key ILIKE '%-%-%' AS has_two_separators,
       regexp_replace(upper(prd_nm), '[^A-Z]', '', 'g') AS name_letters
FROM crm_prd_info
