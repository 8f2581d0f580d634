-- Per sales file: accepted, undated and late (over 7 days) lines and the largest delay.
WITH d AS (
    SELECT s.file_name, e.extracted_at,
           CASE WHEN s.sls_order_dt > 0 AND length(CAST(s.sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(s.sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS od
    FROM parsed_sales s JOIN extract_files e ON s.file_name = e.file_name
)
SELECT file_name, min(extracted_at) AS extracted_at, count(*) AS accepted_lines,
       count(*) FILTER (WHERE od IS NULL) AS undated_lines,
       count(*) FILTER (WHERE CAST(extracted_at AS DATE) - od > 7) AS late_lines,
       CAST(max(CAST(extracted_at AS DATE) - od) AS INTEGER) AS max_delay_days
FROM d GROUP BY file_name
