-- uses: silver_transactions, quarantine_transactions, silver_stores, silver_returns, silver_inventory
-- uses: silver_customers, silver_products
SELECT table_name, quality, row_count, dropped_rows, coalesce(units, 0)::BIGINT AS units
FROM (
    SELECT 'silver_transactions', 'silver', count(*), (SELECT count(*) FROM staged_transactions) - count(*),
           sum(quantity)
    FROM silver_transactions
    UNION ALL
    SELECT 'quarantine_transactions', 'audit', count(*), 0, sum(quantity) FROM quarantine_transactions
    UNION ALL
    SELECT 'silver_stores', 'silver', count(*), 0, 0 FROM silver_stores
    UNION ALL
    SELECT 'silver_returns', 'silver', count(*), (SELECT count(*) FROM staged_returns) - count(*), sum(quantity)
    FROM silver_returns
    UNION ALL
    SELECT 'silver_inventory', 'silver', count(*), 0, sum(stock_on_hand) FROM silver_inventory
    UNION ALL
    SELECT 'silver_customers', 'silver', count(*), (SELECT count(*) FROM customer_docs WHERE customer_id IS NULL), 0
    FROM silver_customers
    UNION ALL
    SELECT 'silver_products', 'silver', count(*), (SELECT count(*) FROM product_docs WHERE product_id IS NULL), 0
    FROM silver_products
) measured (table_name, quality, row_count, dropped_rows, units)
