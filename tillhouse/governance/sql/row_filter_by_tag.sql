-- uses: visible_dimension_rows
SELECT user_email,
       if(NOT sees_pii AND 'gold.dim_customers.customer_id' IN masked, mask, customer_id) AS customer_id,
       if(NOT sees_pii AND 'gold.dim_customers.customer_country' IN masked, mask, customer_country) AS customer_country,
       if(NOT sees_pii AND 'gold.dim_customers.customer_address' IN masked, mask, customer_address) AS customer_address,
       if(NOT sees_pii AND 'gold.dim_customers.service_note' IN masked, mask, service_note) AS service_note
FROM visible_dimension_rows JOIN dim_customers ON table_name = 'dim_customers' AND id = customer_id,
     (SELECT masked, '***MASKED_PII***' AS mask FROM protected_columns)
WHERE user_email IN ('ca@example.com', 'compliance@example.com', 'etl@example.com', 'nobody@example.com')
