-- uses: decoded_messages, parsed_dates
SELECT *, nullif(concat_ws(
    '; ',
    if(transaction_id IS NULL, 'Failed expectation: transaction_id IS NOT NULL', NULL),
    if(quantity > 0, NULL, 'Failed expectation: quantity > 0')
), '') AS quarantine_reasons
FROM (
    SELECT order_id AS transaction_id, customer_id::VARCHAR AS customer_id, product_id::VARCHAR AS product_id,
           store_id::VARCHAR AS store_id, quantity, parsed_at AS transaction_date, 'KAFKA_STREAM' AS source_type
    FROM decoded_messages m LEFT JOIN parsed_dates ON raw_date = m.transaction_date
    WHERE topic = 'orders'
)
QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id ORDER BY quantity DESC NULLS LAST, customer_id, product_id, store_id, transaction_date
) = 1
