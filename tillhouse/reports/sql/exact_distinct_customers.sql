-- uses: silver_transactions
SELECT store_id, date_trunc('month', transaction_date AT TIME ZONE 'UTC')::DATE AS sale_month, count(*) AS sales_rows,
       count(DISTINCT customer_id) AS customers
FROM silver_transactions
WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY CUBE (store_id, sale_month)
