-- All product rows in one table: raw rows dated by the change of its columns, delta lines by their load.
SELECT prd_id, NULL AS cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, TIMESTAMP '2025-01-01' AS dwh_create_date FROM crm_prd_info
UNION ALL
SELECT prd_id, translate(left(prd_key, 5), '-', '_'), prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, TIMESTAMP '2025-01-02' FROM parsed_products
