-- Every sale with the number and category of its product and the id and country of its customer.
SELECT order_number, order_date, product_number, category, customer_id, country, sales_amount, quantity
FROM fact_sales
LEFT JOIN dim_products USING (product_key)
LEFT JOIN dim_customers USING (customer_key)
