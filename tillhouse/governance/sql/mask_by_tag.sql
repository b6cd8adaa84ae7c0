-- uses: silver_customers, reader_rights, protected_columns
SELECT user_email,
       if('customer_id' IN hidden, NULL, customer_id) AS customer_id,
       if('first_name' IN hidden, mask, first_name) AS first_name,
       if('last_name' IN hidden, mask, last_name) AS last_name,
       if('customer_address' IN hidden, mask, customer_address) AS customer_address,
       if('customer_city' IN hidden, mask, customer_city) AS customer_city,
       if('customer_state_province' IN hidden, mask, customer_state_province) AS customer_state_province,
       if('customer_country' IN hidden, mask, customer_country) AS customer_country,
       if('marital_status' IN hidden, mask, marital_status) AS marital_status,
       if('yearly_income' IN hidden, mask, yearly_income) AS yearly_income,
       if('member_card' IN hidden, mask, member_card) AS member_card,
       if('service_note' IN hidden, mask, service_note) AS service_note,
       if('__start_at' IN hidden, NULL, __start_at) AS __start_at,
       if('__end_at' IN hidden, NULL, __end_at) AS __end_at
FROM silver_customers, (
    SELECT user_email, '***MASKED_PII***' AS mask,
           [replace(name, 'silver.silver_customers.', '') FOR name IN masked IF NOT sees_pii] AS hidden
    FROM (VALUES ('ca@example.com'), ('compliance@example.com')) shown (user_email)
    JOIN reader_rights USING (user_email), protected_columns
)
