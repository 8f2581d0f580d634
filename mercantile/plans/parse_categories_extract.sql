-- Accepted data lines of the category files of a full delivery.
SELECT file_name, line_no, a[1] AS id, a[2] AS cat, a[3] AS subcat, a[4] AS maintenance
FROM (SELECT file_name, line_no, list_transform(string_split(regexp_replace(line, '\r+$', ''), ','), lambda x: nullif(x, '')) AS a
      FROM extract_lines WHERE starts_with(file_name, 'source_erp/PX_CAT_G1V2') AND line_no > 1)
WHERE len(a) = 4
