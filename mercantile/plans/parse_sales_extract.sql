-- Accepted data lines of the source_crm/sales_details files, bound by position with lenient casts.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS t FROM extract_lines
    WHERE starts_with(file_name, 'source_crm/sales_details') AND line_no > 1
), f AS (
    SELECT file_name, line_no, list_transform(string_split(t, ','), lambda x: nullif(x, '')) AS a FROM l WHERE t <> ''
)
SELECT file_name, line_no,
       a[1] AS sls_ord_num,
       a[2] AS sls_prd_key,
       CASE WHEN regexp_full_match(a[3], '-?[0-9]+') THEN try_cast(a[3] AS BIGINT) END AS sls_cust_id,
       CASE WHEN regexp_full_match(a[4], '-?[0-9]+') THEN try_cast(a[4] AS INTEGER) END AS sls_order_dt,
       CASE WHEN regexp_full_match(a[5], '-?[0-9]+') THEN try_cast(a[5] AS INTEGER) END AS sls_ship_dt,
       CASE WHEN regexp_full_match(a[6], '-?[0-9]+') THEN try_cast(a[6] AS INTEGER) END AS sls_due_dt,
       CASE WHEN regexp_full_match(a[7], '-?[0-9]+') THEN try_cast(a[7] AS INTEGER) END AS sls_sales,
       CASE WHEN regexp_full_match(a[8], '-?[0-9]+') THEN try_cast(a[8] AS INTEGER) END AS sls_quantity,
       CASE WHEN regexp_full_match(a[9], '-?[0-9]+') THEN try_cast(a[9] AS INTEGER) END AS sls_price
FROM f WHERE len(a) = 9
