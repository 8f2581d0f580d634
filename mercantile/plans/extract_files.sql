-- One row per delta file with its extraction time.
SELECT file_name, min(extracted_at) AS extracted_at FROM extract_lines GROUP BY file_name
