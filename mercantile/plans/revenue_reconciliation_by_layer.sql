-- Lines and revenue per month in the raw table, after cleaning and in the fact, each layer counted on its own.
-- Cleaning keeps the order of rows, so raw and cleaned lines are matched by position.
WITH raw AS (SELECT row_number() OVER () AS n, CAST(sls_sales AS BIGINT) AS raw_sales FROM crm_sales_details),
clean AS (
    SELECT row_number() OVER () AS n, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, sls_sales AS sales,
           sls_prd_key NOT IN (SELECT product_number FROM dim_products WHERE product_number IS NOT NULL) AS no_product,
           sls_cust_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL) AS no_customer
    FROM silver_sales
),
gold AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS c, sum(sales_amount) AS s FROM fact_sales GROUP BY 1)
SELECT clean.m AS order_month, count(*) AS sales_lines, CAST(coalesce(sum(raw_sales), 0) AS BIGINT) AS raw_amount,
       count(*) FILTER (WHERE raw_sales IS DISTINCT FROM sales) AS repaired_lines, CAST(coalesce(sum(sales), 0) AS BIGINT) AS silver_amount,
       count(*) FILTER (WHERE coalesce(no_product, true)) AS lines_without_product,
       count(*) FILTER (WHERE coalesce(no_customer, true)) AS lines_without_customer,
       any_value(c) AS gold_rows, CAST(coalesce(any_value(s), 0) AS BIGINT) AS gold_amount
FROM clean JOIN raw USING (n) JOIN gold ON gold.m IS NOT DISTINCT FROM clean.m
GROUP BY clean.m
