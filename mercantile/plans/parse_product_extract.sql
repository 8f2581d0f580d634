-- Accepted data lines of the source_crm/prd_info files, bound by position with lenient casts.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS t FROM extract_lines
    WHERE starts_with(file_name, 'source_crm/prd_info') AND line_no > 1
), f AS (
    SELECT file_name, line_no, list_transform(string_split(t, ','), lambda x: nullif(x, '')) AS a FROM l WHERE t <> ''
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(a[1], '-?[0-9]+') THEN try_cast(a[1] AS BIGINT) END AS prd_id,
       a[2] AS prd_key,
       a[3] AS prd_nm,
       CASE WHEN regexp_full_match(a[4], '-?[0-9]+') THEN try_cast(a[4] AS INTEGER) END AS prd_cost,
       a[5] AS prd_line,
       CASE WHEN regexp_full_match(a[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(a[6], '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(a[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(a[6], '%Y-%m-%d') END AS prd_start_dt,
       CASE WHEN regexp_full_match(a[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(a[7], '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(a[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(a[7], '%Y-%m-%d') END AS prd_end_dt
FROM f WHERE len(a) = 7
