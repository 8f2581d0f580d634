-- Oldest and youngest birth dates and their completed ages on 2025-01-01.
SELECT oldest_customer,
       CAST(2025 - year(oldest_customer) - CASE WHEN month(oldest_customer) > 1 OR day(oldest_customer) > 1 THEN 1 ELSE 0 END AS INTEGER) AS oldest_customer_age,
       youngest_customer,
       CAST(2025 - year(youngest_customer) - CASE WHEN month(youngest_customer) > 1 OR day(youngest_customer) > 1 THEN 1 ELSE 0 END AS INTEGER) AS youngest_customer_age
FROM (SELECT min(birthdate) AS oldest_customer, max(birthdate) AS youngest_customer FROM dim_customers) t
