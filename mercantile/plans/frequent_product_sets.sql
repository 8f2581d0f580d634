-- Product sets of one to three items held by at least 0.2% of all orders.
WITH b AS (
    SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS item FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), total AS (SELECT count(DISTINCT sls_ord_num) AS n FROM crm_sales_details),
sets AS (
    SELECT [item] AS item_set, 1 AS set_size, count(*) AS orders FROM b GROUP BY item
    UNION ALL
    SELECT [x.item, y.item], 2, count(*) FROM b x JOIN b y ON x.basket = y.basket AND x.item < y.item GROUP BY x.item, y.item
    UNION ALL
    SELECT [x.item, y.item, z.item], 3, count(*) FROM b x
    JOIN b y ON x.basket = y.basket AND x.item < y.item
    JOIN b z ON x.basket = z.basket AND y.item < z.item
    GROUP BY x.item, y.item, z.item
)
SELECT item_set, CAST(set_size AS INTEGER) AS set_size, orders, CAST(orders AS DOUBLE) / total.n AS support
FROM sets, total WHERE orders * 500 >= total.n
