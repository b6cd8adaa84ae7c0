-- uses: parsed_dates
SELECT DISTINCT parsed_at AS return_date, product_id::VARCHAR AS product_id, store_id::VARCHAR AS store_id,
       try_cast(regexp_extract(quantity, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS quantity
FROM product_returns r LEFT JOIN parsed_dates ON raw_date = r.return_date
