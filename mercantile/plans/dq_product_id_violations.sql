-- Raw product version ids held by more than one row, and the NULL id if any row lacks one.
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
