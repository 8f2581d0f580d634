-- Each cleaned sale with the product version valid on its order date.
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       p.prd_id AS product_id, p.prd_start_dt AS version_start, p.prd_cost AS version_cost,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity
FROM silver_sales s LEFT JOIN silver_products p
  ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
