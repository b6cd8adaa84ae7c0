-- uses: fact_sales, reader_rights
SELECT user_email, transaction_id, store_id, data_region, total_revenue
FROM fact_sales JOIN reader_rights ON sees_all_regions OR list_contains(regions, data_region)
WHERE user_email IN ('manager@example.com', 'admin@example.com', 'nobody@example.com')
