-- uses: silver_inventory, dim_products, dim_stores
SELECT i.*, product_name, store_country, sales_region AS data_region
FROM silver_inventory i JOIN dim_products USING (product_id) LEFT JOIN dim_stores USING (store_id)
