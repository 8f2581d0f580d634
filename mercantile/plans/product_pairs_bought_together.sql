-- Product pairs found together in at least 25 orders, with confidences.
WITH b AS (
    SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS item FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), s AS (SELECT item, count(*) AS n FROM b GROUP BY item),
p AS (
    SELECT x.item AS product_a, y.item AS product_b, count(*) AS orders_together
    FROM b x JOIN b y ON x.basket = y.basket AND x.item < y.item
    GROUP BY 1, 2 HAVING count(*) >= 25
)
SELECT p.product_a, p.product_b, p.orders_together,
       CAST(p.orders_together AS DOUBLE) / sa.n AS confidence_a_to_b,
       CAST(p.orders_together AS DOUBLE) / sb.n AS confidence_b_to_a
FROM p JOIN s sa ON p.product_a = sa.item JOIN s sb ON p.product_b = sb.item
