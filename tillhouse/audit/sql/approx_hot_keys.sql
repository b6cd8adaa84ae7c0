SELECT key_column, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM pos_transactions) AS total_rows
FROM (UNPIVOT pos_transactions ON product_id, store_id, customer_id INTO NAME key_column VALUE key_value)
GROUP BY key_column, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM pos_transactions)
