-- Accepted data lines of the source_erp/LOC_A101 files, bound by position with lenient casts.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS t FROM extract_lines
    WHERE starts_with(file_name, 'source_erp/LOC_A101') AND line_no > 1
), f AS (
    SELECT file_name, line_no, list_transform(string_split(t, ','), lambda x: nullif(x, '')) AS a FROM l WHERE t <> ''
)
SELECT file_name, line_no,
       a[1] AS cid,
       a[2] AS cntry
FROM f WHERE len(a) = 2
