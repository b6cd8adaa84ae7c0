-- All columns but the load time and the topic's label.
-- uses: decoded_messages
SELECT record_key, inventory_date, store_id, product_id, stock_on_hand, reorder_flag, msg_timestamp AS kafka_timestamp
FROM decoded_messages WHERE topic = 'inventory'
