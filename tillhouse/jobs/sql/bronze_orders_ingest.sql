-- All columns but the load time and the topic's label.
-- uses: decoded_messages
SELECT record_key, transaction_date, stock_date, product_id, customer_id, store_id, quantity,
       msg_timestamp AS kafka_timestamp
FROM decoded_messages WHERE topic = 'orders'
