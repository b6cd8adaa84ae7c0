-- The date text of every row of the four fact feeds.
-- uses: decoded_messages
SELECT 'transactions' AS feed, transaction_date AS raw_date FROM pos_transactions
UNION ALL
SELECT 'returns', return_date FROM product_returns
UNION ALL
SELECT topic, if(topic = 'orders', transaction_date, inventory_date) FROM decoded_messages
