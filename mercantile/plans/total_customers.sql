-- Customer dimension rows.
SELECT count(customer_key) AS total_customers FROM dim_customers
