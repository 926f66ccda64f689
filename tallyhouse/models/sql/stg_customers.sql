SELECT * REPLACE (left(customer_zip_code_prefix, 5) AS customer_zip_code_prefix)
FROM raw_customers
