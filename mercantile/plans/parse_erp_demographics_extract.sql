-- Accepted data lines of the source_erp/CUST_AZ12 files, bound by position with lenient casts.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS t FROM extract_lines
    WHERE starts_with(file_name, 'source_erp/CUST_AZ12') AND line_no > 1
), f AS (
    SELECT file_name, line_no, list_transform(string_split(t, ','), lambda x: nullif(x, '')) AS a FROM l WHERE t <> ''
)
SELECT file_name, line_no,
       a[1] AS cid,
       CASE WHEN regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(a[2], '%Y-%m-%d') AS DATE) END AS bdate,
       a[3] AS gen
FROM f WHERE len(a) = 3
