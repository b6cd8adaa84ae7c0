-- The exact lag of every message that has a readable date.
-- uses: decoded_messages, parsed_dates
SELECT topic, date_trunc('month', msg_timestamp AT TIME ZONE 'UTC')::DATE AS sent_month,
       floor((epoch_us(msg_timestamp) - epoch_us(parsed_at)) / 1e6)::BIGINT AS lag_seconds
FROM decoded_messages JOIN parsed_dates ON raw_date = if(topic = 'orders', transaction_date, inventory_date)
