-- uses: decoded_messages, parsed_dates
SELECT parsed_at AS inventory_date, store_id::VARCHAR AS store_id, product_id::VARCHAR AS product_id,
       stock_on_hand, reorder_flag
FROM decoded_messages m LEFT JOIN parsed_dates ON raw_date = coalesce(m.inventory_date, stock_date)
WHERE topic = 'inventory'
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id, parsed_at ORDER BY msg_timestamp DESC, stock_on_hand, reorder_flag
) = 1
