-- uses: message_bodies
WITH named AS (
    SELECT topic, msg_timestamp, body, unnest(list_distinct(json_keys(body))) AS field_name FROM message_bodies
), fields AS (
    SELECT topic, msg_timestamp, field_name,
           CASE json_type(body, '/' || field_name)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
           END AS value_kind
    FROM named
    UNION ALL
    SELECT topic, msg_timestamp, NULL, 'unreadable' FROM message_bodies WHERE body IS NULL
)
SELECT topic, field_name, value_kind,
       coalesce(if(
           topic = 'orders',
           field_name IN ('transaction_date', 'stock_date', 'product_id', 'customer_id', 'store_id', 'quantity'),
           field_name IN ('inventory_date', 'store_id', 'product_id', 'stock_on_hand', 'reorder_flag')
       ), false) AS declared,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM fields
GROUP BY topic, field_name, value_kind
