-- Accepted data lines of the source_crm/cust_info files, bound by position with lenient casts.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS t FROM extract_lines
    WHERE starts_with(file_name, 'source_crm/cust_info') AND line_no > 1
), f AS (
    SELECT file_name, line_no, list_transform(string_split(t, ','), lambda x: nullif(x, '')) AS a FROM l WHERE t <> ''
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(a[1], '-?[0-9]+') THEN try_cast(a[1] AS BIGINT) END AS cst_id,
       a[2] AS cst_key,
       a[3] AS cst_firstname,
       a[4] AS cst_lastname,
       a[5] AS cst_marital_status,
       a[6] AS cst_gndr,
       CASE WHEN regexp_full_match(a[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(a[7], '%Y-%m-%d') AS DATE) END AS cst_create_date
FROM f WHERE len(a) = 7
