-- uses: sales_lines, staged_transactions, fact_sales
SELECT source_type, count(*) FILTER (step = 'raw') AS raw_rows,
       raw_rows - count(*) FILTER (step = 'staged') AS merged_rows,
       count(*) FILTER (step = 'staged' AND quantity <= 0) AS quarantined_rows,
       count(*) FILTER (step = 'staged' AND quantity IS NULL) AS null_quantity_rows,
       count(*) FILTER (step = 'staged' AND quantity > 0 AND p.product_id IS NULL) AS unknown_product_rows,
       count(*) FILTER (step = 'fact') AS fact_rows,
       count(*) FILTER (step = 'fact' AND s.store_id IS NULL) AS unknown_store_rows
FROM (VALUES ('BATCH_CSV'), ('KAFKA_STREAM')) sources (source_type)
LEFT JOIN (
    SELECT 'raw' AS step, * FROM sales_lines
    UNION ALL SELECT 'staged', * FROM staged_transactions
    UNION ALL SELECT 'fact', * FROM staged_transactions SEMI JOIN fact_sales USING (transaction_id)
) lines USING (source_type)
LEFT JOIN dim_products p ON p.product_id = lines.product_id
LEFT JOIN dim_stores s ON s.store_id = lines.store_id
GROUP BY source_type
