-- uses: silver_customers, reader_rights, protected_columns
SELECT user_email, sees_pii AS exempt, versions AS rows_checked,
       CASE
           WHEN sees_pii THEN hidden
           WHEN 'silver.silver_customers.customer_address' IN masked THEN 0
           ELSE versions - hidden
       END AS violations,
       violations = 0 AS passed
FROM reader_rights, protected_columns, (
    SELECT count(*) AS versions,
           count(*) FILTER (customer_address IS NULL OR contains(customer_address, 'MASKED')) AS hidden
    FROM silver_customers
)
WHERE known
