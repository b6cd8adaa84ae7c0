-- Till lines and orders, conformed and not yet deduplicated.
-- uses: decoded_messages, parsed_dates
SELECT concat_ws('-', 'batch', store_id, customer_id, product_id, t.transaction_date) AS transaction_id,
       customer_id::VARCHAR AS customer_id, product_id::VARCHAR AS product_id, store_id::VARCHAR AS store_id,
       try_cast(regexp_extract(quantity, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS quantity,
       parsed_at AS transaction_date, 'BATCH_CSV' AS source_type
FROM pos_transactions t LEFT JOIN parsed_dates ON raw_date = t.transaction_date
UNION ALL
SELECT concat_ws('-', 'stream', customer_id, product_id, transaction_date),
       customer_id::VARCHAR, product_id::VARCHAR, store_id::VARCHAR, quantity, parsed_at, 'KAFKA_STREAM'
FROM decoded_messages LEFT JOIN parsed_dates ON raw_date = transaction_date
WHERE topic = 'orders'
