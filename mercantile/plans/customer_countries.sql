-- Distinct known countries of the customer dimension.
SELECT DISTINCT country FROM dim_customers WHERE country <> 'N/A'
