-- uses: silver_transactions, dim_products, dim_stores
SELECT t.* EXCLUDE (source_type), store_country, sales_region AS data_region,
       quantity * product_retail_price AS total_revenue,
       quantity * product_retail_price - quantity * product_cost AS total_profit
FROM silver_transactions t JOIN dim_products USING (product_id) LEFT JOIN dim_stores USING (store_id)
