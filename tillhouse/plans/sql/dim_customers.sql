-- uses: silver_customers
SELECT * REPLACE (customer_id::VARCHAR AS customer_id) FROM silver_customers WHERE __end_at IS NULL
