-- Structural invariants of a built warehouse.
WITH checks AS (
    SELECT 'silver_customer_ids_unique' AS invariant,
           (SELECT count(*) FROM (SELECT cst_id FROM silver_customers WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1) r) AS offending
    UNION ALL
    SELECT 'customer_keys_dense',
           (SELECT count(*) FROM dim_customers) - (SELECT count(DISTINCT customer_key) FROM dim_customers
                                                   WHERE customer_key BETWEEN 1 AND (SELECT count(*) FROM dim_customers))
    UNION ALL
    SELECT 'product_keys_dense',
           (SELECT count(*) FROM dim_products) - (SELECT count(DISTINCT product_key) FROM dim_products
                                                  WHERE product_key BETWEEN 1 AND (SELECT count(*) FROM dim_products))
    UNION ALL
    SELECT 'one_open_version_per_key', (
        SELECT count(*) FROM (
            SELECT prd_key FROM (
                SELECT prd_key, lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS nxt
                FROM crm_prd_info) v
            WHERE prd_key IS NOT NULL GROUP BY prd_key HAVING count(*) FILTER (WHERE nxt IS NULL) <> 1) o)
    UNION ALL
    SELECT 'fact_rows_match_sales', abs((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales))
)
SELECT invariant, offending = 0 AS passed, CAST(offending AS BIGINT) AS offending FROM checks
