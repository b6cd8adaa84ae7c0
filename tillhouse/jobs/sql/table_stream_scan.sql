-- uses: sales_lines
SELECT * FROM sales_lines WHERE source_type = 'KAFKA_STREAM'
