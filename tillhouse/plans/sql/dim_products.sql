-- uses: silver_products
SELECT * REPLACE (product_id::VARCHAR AS product_id) FROM silver_products WHERE __end_at IS NULL
