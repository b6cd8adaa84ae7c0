-- uses: silver_transactions
WITH purchases AS (
    SELECT store_id, customer_id, product_id, (transaction_date AT TIME ZONE 'UTC')::DATE AS sale_day, source_type,
           count(*) AS lines, sum(quantity)::BIGINT AS units
    FROM silver_transactions GROUP BY ALL
)
SELECT store_id, customer_id, product_id, sale_day, b.lines AS batch_rows, b.units AS batch_units,
       s.lines AS stream_rows, s.units AS stream_units
FROM purchases b JOIN purchases s USING (store_id, customer_id, product_id, sale_day)
WHERE b.source_type = 'BATCH_CSV' AND s.source_type = 'KAFKA_STREAM'
