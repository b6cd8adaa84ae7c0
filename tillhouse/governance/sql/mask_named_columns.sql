-- uses: silver_customers, reader_rights
SELECT user_email, customer_id, __start_at, if(sees_names, first_name, '***MASKED***') AS first_name,
       if(sees_names, last_name, '***MASKED***') AS last_name, customer_country
FROM (
    SELECT *, unnest(['admin@example.com', 'etl@example.com', 'nobody@example.com']) AS user_email FROM silver_customers
) JOIN reader_rights USING (user_email)
