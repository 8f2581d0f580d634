-- Arithmetic on every raw sales line.
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       abs(CAST(sls_price AS BIGINT)) AS abs_price,
       abs(CAST(sls_price AS BIGINT)) * sls_quantity AS extended_amount,
       CAST(sls_sales AS BIGINT) - CAST(sls_price AS BIGINT) * sls_quantity AS amount_gap,
       CAST(sls_sales AS DOUBLE) / nullif(CAST(sls_quantity AS DOUBLE), 0) AS amount_per_unit,
       round(CAST(sls_sales AS DOUBLE) / nullif(CAST(sls_quantity AS DOUBLE), 0), 2) AS amount_per_unit_2dp
FROM crm_sales_details
