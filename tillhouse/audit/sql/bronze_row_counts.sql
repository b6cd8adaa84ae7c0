SELECT 'transactions' AS table_name, count(*) AS row_count FROM pos_transactions
UNION ALL SELECT 'regions', count(*) FROM sales_regions
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'calendar', count(*) FROM calendar_days
UNION ALL SELECT 'returns', count(*) FROM product_returns
UNION ALL SELECT 'raw_orders', count(*) FROM order_messages
UNION ALL SELECT 'raw_inventory', count(*) FROM inventory_messages
UNION ALL
SELECT 'raw_customers', count(*) FROM customer_docs WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM customer_docs)
UNION ALL
SELECT 'raw_products', count(*) FROM product_docs WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM product_docs)
