-- uses: staged_transactions, staged_returns
SELECT 'transactions' AS dataset, transaction_id AS record_id, transaction_date AS record_time, product_id, store_id,
       quantity, 'Failed expectation: quantity > 0' AS quarantine_reasons
FROM staged_transactions WHERE coalesce(quantity, 0) <= 0
UNION ALL
SELECT 'returns', NULL, return_date, product_id, store_id, quantity, 'Failed expectation: quantity > 0'
FROM staged_returns WHERE coalesce(quantity, 0) <= 0
UNION ALL
SELECT 'customers', doc_id, snapshot_ts, NULL, NULL, NULL, 'Failed expectation: customer_id IS NOT NULL'
FROM customer_docs WHERE customer_id IS NULL
UNION ALL
SELECT 'products', doc_id, snapshot_ts, NULL, NULL, NULL, 'Failed expectation: product_id IS NOT NULL'
FROM product_docs WHERE product_id IS NULL
