-- uses: silver_transactions, dim_products
SELECT transaction_id, t.product_id, transaction_date, quantity, v.__start_at AS version_start,
       quantity * v.product_retail_price AS historical_revenue,
       quantity * v.product_retail_price - quantity * v.product_cost AS historical_profit,
       quantity * p.product_retail_price AS current_revenue
FROM silver_transactions t
JOIN dim_products p ON p.product_id = t.product_id
LEFT JOIN silver_products v ON v.product_id::VARCHAR = t.product_id
    AND v.__start_at <= transaction_date AND transaction_date < coalesce(v.__end_at, 'infinity')
