-- uses: silver_returns, dim_products, dim_stores
SELECT return_date, store_id, product_id, quantity AS returned_quantity, quantity * product_cost AS total_return_cost,
       store_country, sales_region AS data_region
FROM silver_returns JOIN dim_products USING (product_id) LEFT JOIN dim_stores USING (store_id)
