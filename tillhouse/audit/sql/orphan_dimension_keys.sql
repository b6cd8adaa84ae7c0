-- uses: silver_transactions, silver_returns, silver_inventory, dim_products, dim_stores, dim_customers
SELECT source_table, dimension, missing_id, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT 'silver_transactions', unnest(['product', 'store', 'customer']),
           unnest([product_id, store_id, customer_id]), transaction_date
    FROM silver_transactions
    UNION ALL
    SELECT 'silver_returns', unnest(['product', 'store']), unnest([product_id, store_id]), return_date
    FROM silver_returns
    UNION ALL
    SELECT 'silver_inventory', unnest(['product', 'store']), unnest([product_id, store_id]), inventory_date
    FROM silver_inventory
) used (source_table, dimension, missing_id, seen)
ANTI JOIN (
    SELECT 'product', product_id FROM dim_products
    UNION ALL SELECT 'store', store_id FROM dim_stores
    UNION ALL SELECT 'customer', customer_id FROM dim_customers
) known (known_dimension, known_id) ON known_dimension = dimension AND known_id = missing_id
GROUP BY ALL
