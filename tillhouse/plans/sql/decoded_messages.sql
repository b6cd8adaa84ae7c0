-- The payload fields of both topics. A number field takes only a JSON integer.
-- uses: message_bodies
SELECT topic, msg_partition, msg_offset, msg_timestamp, decode(msg_key) AS record_key,
       (body ->> 'order_id') AS order_id, (body ->> 'transaction_date') AS transaction_date,
       (body ->> 'stock_date') AS stock_date, (body ->> 'inventory_date') AS inventory_date,
       numbers[1] AS product_id, numbers[2] AS customer_id, numbers[3] AS store_id,
       try_cast(numbers[4] AS INTEGER) AS quantity, try_cast(numbers[5] AS INTEGER) AS stock_on_hand,
       try_cast(numbers[6] AS INTEGER) AS reorder_flag
FROM (
    SELECT *, list_transform(
        json_extract(body, ['product_id', 'customer_id', 'store_id', 'quantity', 'stock_on_hand', 'reorder_flag']),
        lambda value: try_cast(regexp_extract(value::VARCHAR, '^-?\d+$') AS BIGINT)
    ) AS numbers
    FROM message_bodies
)
