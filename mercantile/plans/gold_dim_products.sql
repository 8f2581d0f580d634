-- Product dimension: current versions with their category, numbered by start date then product number.
SELECT
    row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_key ASC NULLS FIRST) AS product_key,
    p.prd_id AS product_id,
    p.prd_key AS product_number,
    p.prd_nm AS product_name,
    p.cat_id AS category_id,
    g.cat AS category,
    g.subcat AS subcategory,
    g.maintenance AS maintenance,
    p.prd_cost AS cost,
    p.prd_line AS product_line,
    p.prd_start_dt AS start_date
FROM silver_products p
LEFT JOIN silver_categories g ON p.cat_id = g.id
WHERE p.prd_end_dt IS NULL
