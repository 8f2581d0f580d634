-- Per delta file: non-empty data lines, lines with the right field count, and rejected lines.
WITH l AS (
    SELECT file_name, CASE WHEN line_no > 1 THEN regexp_replace(line, '\r+$', '') ELSE '' END AS t,
           regexp_extract(file_name, '^(.*)_[0-9]{8}_', 1) AS src
    FROM extract_lines
), w AS (
    SELECT file_name, src, CASE WHEN t <> '' THEN len(string_split(t, ',')) END AS width FROM l
)
SELECT file_name, regexp_extract(src, '^[^/]*/(.*)$', 1) AS source, count(width) AS data_lines,
       count(*) FILTER (WHERE width = CASE src WHEN 'source_crm/sales_details' THEN 9 WHEN 'source_crm/cust_info' THEN 7
                                              WHEN 'source_crm/prd_info' THEN 7 WHEN 'source_erp/CUST_AZ12' THEN 3
                                              WHEN 'source_erp/LOC_A101' THEN 2 END) AS loaded_rows,
       count(*) FILTER (WHERE width <> CASE src WHEN 'source_crm/sales_details' THEN 9 WHEN 'source_crm/cust_info' THEN 7
                                               WHEN 'source_crm/prd_info' THEN 7 WHEN 'source_erp/CUST_AZ12' THEN 3
                                               WHEN 'source_erp/LOC_A101' THEN 2 END) AS rejected_lines
FROM w WHERE src IN ('source_crm/sales_details', 'source_crm/cust_info', 'source_crm/prd_info', 'source_erp/CUST_AZ12', 'source_erp/LOC_A101')
GROUP BY file_name, src
