-- uses: staged_transactions, staged_returns
SELECT dataset, rule_name, rule_text, count(*) FILTER (outcome) AS passed_rows,
       count(*) FILTER (NOT outcome) AS failed_rows, count(o.rule_no) FILTER (outcome IS NULL) AS unknown_rows
FROM (VALUES
    (1, 'transactions', 'valid_id', 'transaction_id IS NOT NULL'),
    (2, 'transactions', 'valid_quantity', 'quantity > 0'),
    (3, 'customers', 'valid_id', 'customer_id IS NOT NULL'),
    (4, 'products', 'valid_id', 'product_id IS NOT NULL'),
    (5, 'returns', 'valid_quantity', 'quantity > 0')
) r (rule_no, dataset, rule_name, rule_text)
LEFT JOIN (
    SELECT 1, transaction_id IS NOT NULL FROM staged_transactions
    UNION ALL SELECT 2, quantity > 0 FROM staged_transactions
    UNION ALL SELECT 3, customer_id IS NOT NULL FROM customer_docs
    UNION ALL SELECT 4, product_id IS NOT NULL FROM product_docs
    UNION ALL SELECT 5, quantity > 0 FROM staged_returns
) o (rule_no, outcome) ON r.rule_no = o.rule_no
GROUP BY ALL
